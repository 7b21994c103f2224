"""Tests for parsing CSV and JSON stored in string columns. The malformed records are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, substring_index, transform

from milepost.functions.csv_text import split_fields, unquote
from milepost.schemas import JSON_LINES
from milepost.session import default_settings
from milepost.sources.csv_blocks import read_records
from milepost.sources.json_lines import (
    profile_json_schema,
    parse_lines,
    extract_valid_census_records,
)
from tests.support.comparison import assert_same_rows
from tests.support.rows import format_csv_record, evaluate_expression, make_df


def parse_csv_fields(record: str) -> Column:
    return transform(split_fields(record), unquote)


def make_json_lines_df(lines) -> DataFrame:
    return make_df(
        [
            ("demographics/a.json", line_number, text)
            for line_number, text in enumerate(lines, start=1)
        ],
        JSON_LINES,
    )


def parse_census_field_values(field_name: str, values: dict) -> dict:
    lines = [
        f'{{"recordid": {json.dumps(text)}, "fields": {{"{field_name}": {text}}}}}'
        for text in values
    ]
    return dict(
        extract_valid_census_records(parse_lines(make_json_lines_df(lines)))
        .select("recordid", f"fields.{field_name}")
        .collect()
    )


def split_records_with_regex(text: str) -> list[str]:
    field_pattern = r'(?>"(?:[^"]|"")*+"|(?:(?!\r\n)[^",\n])*+)'
    return re.findall(
        rf"(?!\Z)({field_pattern}(?:,{field_pattern})*+|[^\n]*?)(?:\r?\n|\Z)", text
    )


def test_arbitrary_csv_fields_round_trip():
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a,"\\\r\n é', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['a"' * 100_000, "after a very long field"])
    fields_by_record = {format_csv_record(row): row for row in rows}
    assert evaluate_expression(parse_csv_fields, fields_by_record) == fields_by_record


def test_malformed_quoting_returns_null():
    malformed = [
        '"unclosed,b',
        'in"side,b',
        '"closed"early,b',
        '"a" ,b',
        'a,"""',
        'a,"b"\n',
    ]
    assert evaluate_expression(parse_csv_fields, malformed) == dict.fromkeys(malformed)


def test_read_records_splits_files_and_isolates_lines_with_unbalanced_quotes(
    folder, tmp_path
):
    records_by_content = {
        'a,"b\r\nc"\r\nd,e': ['a,"b\r\nc"', "d,e"],
        'a,"b\nc,"d"\n': ['a,"b', 'c,"d"'],
        "a\n\nb\n": ["a", "", "b"],
        "": [],
    }
    for file_index, text in enumerate(records_by_content):
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    expected = [
        indexed_record
        for records in records_by_content.values()
        for indexed_record in enumerate(records)
    ]
    assert_same_rows(read_records(folder / "*.csv").drop("file").collect(), expected)


@pytest.mark.parametrize("block_bytes", ["7", "60"])
def test_records_are_independent_of_block_boundaries(
    spark, folder, tmp_path, block_bytes
):
    rng, expected = random.Random(2), []
    for file_index in range(12):
        text = "".join(
            rng.choices(
                ['"', '"', ',"', '",', '""', "a", "\n", "\n", "\r\n", "\nb\nc\n"], k=120
            )
        )
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += [
            (f"{file_index}.csv", *indexed_record)
            for indexed_record in enumerate(split_records_with_regex(text))
        ]

    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with default_settings(spark, settings):
        actual = (
            read_records(folder / "*.csv")
            .withColumn("file", substring_index("file", "/", -1))
            .collect()
        )
    assert_same_rows(actual, expected)


def test_json_line_must_be_an_object_or_array_of_objects():
    record_counts = {"{}": 1, ' [{"a": 1}, {}] ': 2, "[]": 0, '{"x": 1, "x": 2}': 1}
    malformed = [
        "7",
        "null",
        '"text"',
        "[{}, 7]",
        "[null]",
        "[[{}]]",
        "[{}",
        "{} {}",
        "{},{}",
        "{} tail",
        "{'a': 1}",
    ]
    malformed += ['{"a": NaN}', "[" * 100_000]
    actual_df = parse_lines(make_json_lines_df([*record_counts, *malformed])).select(
        "line_text", array_size("records")
    )
    assert dict(actual_df.collect()) == record_counts | dict.fromkeys(malformed)


def test_json_field_with_wrong_type_is_null():
    integer_cases = {"7": 7, "70123.0": 70123, "7e2": 700, f"{2**63 - 1}.0": 2**63 - 1}
    integer_cases |= dict.fromkeys(
        ["1.5", "0.0000001", '"7"', "true", str(2**63), "1e30"]
    )
    integer_cases |= dict.fromkeys(
        [
            "9.223372036854775808e18",
            "7.00000000000000000001e0",
            f"1e{'9' * 30}",
            "9" * 5000,
        ]
    )
    integer_cases |= {"9.223372036854775807e18": 2**63 - 1, '1, "count": 2': 2}
    float_cases = {"7": 7.0, "2.5": 2.5, '"n/a"': None, '"2.5"': None, "null": None}
    string_cases = {json.dumps("Cañon "): "Cañon ", '""': "", "7": None, "{}": None}
    assert parse_census_field_values("count", integer_cases) == integer_cases
    assert parse_census_field_values("median_age", float_cases) == float_cases
    assert parse_census_field_values("city", string_cases) == string_cases


def test_schema_profile_includes_all_nested_paths_and_types():
    lines = [
        '[{"a": {"b": [1, 2.0, 1e2, [null]]}}, {"a": 1, "a": "last"}]',
        f'{{"a.b": [{10**30}, true]}}',
        "{}",
        "[{",
    ]
    expected = [
        ("a", "object", 1, 1, 0.25),
        ("a", "string", 1, 1, 0.25),
        ("a.b", "array", 2, 2, 0.5),
        ("a.b[]", "integer", 2, 2, 0.5),
        ("a.b[]", "float", 2, 1, 0.25),
        ("a.b[]", "boolean", 1, 1, 0.25),
        ("a.b[]", "array", 1, 1, 0.25),
        ("a.b[][]", "null", 1, 1, 0.25),
    ]
    assert_same_rows(profile_json_schema(make_json_lines_df(lines)).collect(), expected)
