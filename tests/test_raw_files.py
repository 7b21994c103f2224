"""Tests for the raw CSV and JSON readers. Malformed files are synthetic."""

import json

import pytest

from milepost import schemas
from milepost.errors import MissingInputError, QualityError
from milepost.sources import raw_files, raw_text
from milepost.sources.csv_records import (
    parse_records,
    rejected_records,
    valid_accidents,
)
from milepost.sources.source_tables import SourceTables
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    csv_records,
    collect_sorted_values,
    write_lines,
)

STANDARD_COLUMNS = list(schemas.ACCIDENT_HEADERS)
LINE_BREAKS = ["plain", "one\r\ntwo", "one\ntwo", "one\rtwo", "ends\r\n", None]
RECORDS = [
    {"recordid": "r1", "fields": {"city": "Ashford", "total_population": 70123.0}},
    {
        "recordid": "r2",
        "fields": {"total_population": 80000, "city": "Cañon Vale", "extra": [1]},
    },
]


def test_csv_columns_are_mapped_by_header_and_read_as_strings(folder, tmp_path):
    row = make_accident(
        "A-1", notes="kept", temperature="NA", description=' a "b",\nc\\ ', humidity=""
    )
    write_lines(
        tmp_path / "a.csv",
        csv_records([row], ["notes", *reversed(schemas.REQUIRED_COLUMNS)]),
    )

    (actual,) = raw_files.read_accident_csv(folder / "*.csv").collect()

    assert actual.asDict() == {
        name: row[name] or None for name in ["notes", *schemas.REQUIRED_COLUMNS]
    }


def test_quoted_line_breaks_are_preserved_in_lf_and_crlf_files(folder, tmp_path):
    rows = [
        make_accident(f"A-{i}", description=text, sunrise_sunset=text)
        for i, text in enumerate(LINE_BREAKS)
    ]
    write_lines(tmp_path / "a.csv", csv_records(rows), "\n")
    write_lines(tmp_path / "b.csv", csv_records(rows), "\r\n")
    assert [
        row.asDict() for row in raw_files.read_accident_csv(folder / "*.csv").collect()
    ] == rows * 2


def test_csv_round_trip_preserves_trailing_carriage_returns(folder):
    rows = [make_accident("A-1", description="\r", sunrise_sunset="Night\r")]
    raw_files.write_accident_csv(make_accidents_df(*rows), folder / "written")
    assert [
        row.asDict()
        for row in raw_files.read_accident_csv(folder / "written/*.csv").collect()
    ] == rows


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda record: f"extra,{record}",
            "Record 2 of .* has 31 fields instead of 30",
        ),
        (
            lambda record: record.rpartition(",")[0],
            "Record 2 of .* has 29 fields instead of 30",
        ),
        (lambda record: f'"A"{record}', "Record 2 of .* is badly quoted"),
    ],
    ids=["too_many_fields", "too_few_fields", "bad_quoting"],
)
def test_malformed_record_fails_both_strict_readers_despite_column_pruning(
    folder, tmp_path, damage, complaint
):
    header, valid_record = csv_records([make_accident("A-1")])
    write_lines(
        tmp_path / "a.csv", [header, valid_record, damage(valid_record), valid_record]
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        raw_files.read_accident_csv(folder / "a.csv").select("id").collect()
    with pytest.raises(QualityError, match=complaint):
        raw_text.read_accident_source(folder / "a.csv")


def test_accident_source_rejects_blank_lines_and_mismatched_headers(folder, tmp_path):
    header, valid_record = csv_records([make_accident("A-1")])
    write_lines(tmp_path / "a.csv", [header, valid_record, "", valid_record])
    write_lines(tmp_path / "b.csv", csv_records([], STANDARD_COLUMNS[::-1]))

    with pytest.raises(QualityError, match="blank lines"):
        raw_text.read_accident_source(folder / "a.csv")
    with pytest.raises(MissingInputError, match="same header"):
        raw_text.read_accident_source(folder / "*.csv")
    assert raw_text.read_accident_source(folder / "b.csv")[1] == 0


def test_census_line_numbers_are_preserved_across_blocks(
    folder, tmp_path, small_blocks
):
    lines = [json.dumps({"recordid": f"r{number}"}) for number in range(400)]
    write_lines(tmp_path / "demographics/all cities+1.json", lines)
    expected = [
        ("demographics/all cities+1.json", number, line)
        for number, line in enumerate(lines, start=1)
    ]
    assert_same_rows(raw_text.read_json_lines(folder).collect(), expected)


def test_error_names_missing_required_column(folder, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        csv_records(
            [make_accident("A-1")],
            [name for name in STANDARD_COLUMNS if name != "humidity"],
        ),
    )
    with pytest.raises(MissingInputError, match=r"Humidity\(%\)"):
        raw_files.read_accident_csv(folder / "*.csv")


def test_header_drift_fails_strict_read_instead_of_shifting_columns(folder, tmp_path):
    write_lines(tmp_path / "a.csv", csv_records([make_accident("A-1")]))
    write_lines(
        tmp_path / "b.csv", csv_records([make_accident("A-2")], STANDARD_COLUMNS[::-1])
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        raw_files.read_accident_csv(folder / "*.csv").select("id", "city").collect()


def test_permissive_read_uses_per_file_headers_and_retains_rejected_records(
    folder, tmp_path
):
    header, first, second = csv_records(
        [make_accident("A-1", description="two\r\nlines"), make_accident("A-2")]
    )
    write_lines(
        tmp_path / "accidents/a.csv",
        [f"\N{BYTE ORDER MARK}{header}", first, 'A-9,"cut off', second],
    )
    write_lines(
        tmp_path / "accidents/b.csv",
        csv_records([make_accident("A-3")], STANDARD_COLUMNS[::-1]),
    )

    parsed_df = parse_records(raw_text.read_csv_records(folder))

    expected = [
        ("A-1", "two\r\nlines"),
        ("A-2", "Right lane blocked."),
        ("A-3", "Right lane blocked."),
    ]
    assert_same_rows(
        valid_accidents(parsed_df).select("id", "description").collect(), expected
    )
    assert_same_rows(
        rejected_records(parsed_df).collect(),
        [("accidents/a.csv", 2, "bad_quoting", 'A-9,"cut off')],
    )


@pytest.mark.parametrize(
    ("lines", "pretty_printed"),
    [
        (list(map(json.dumps, RECORDS)), False),
        ([json.dumps(RECORDS)], False),
        ([json.dumps(RECORDS, indent=2)], True),
    ],
    ids=["one_per_line", "array_on_one_line", "pretty_printed"],
)
def test_census_reader_supports_json_lines_and_arrays(
    folder, tmp_path, lines, pretty_printed
):
    write_lines(tmp_path / "a.json", lines)

    census_df = raw_files.read_census_json(folder / "*.json", pretty_printed)

    assert census_df.schema.simpleString() == schemas.CENSUS_RECORDS.simpleString()
    assert collect_sorted_values(census_df, "fields.total_population") == [70123, 80000]
    assert collect_sorted_values(census_df, "fields.city") == ["Ashford", "Cañon Vale"]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ('{"recordid": "r1", "fields": {"ci', "MALFORMED_RECORD"),
        ('{"fields": {"count": 1.5}}', "not a whole number"),
    ],
)
def test_malformed_census_record_fails_strict_read(folder, tmp_path, line, complaint):
    write_lines(tmp_path / "a.json", [line])
    with pytest.raises(Exception, match=complaint):
        raw_files.read_census_json(folder / "*.json").collect()


@pytest.mark.parametrize(
    "read",
    [
        raw_files.read_accident_csv,
        raw_files.read_census_json,
        raw_text.read_csv_records,
    ],
)
def test_missing_file_raises_error(folder, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(folder / "nowhere")


@pytest.mark.parametrize("dataset", ["accidents", "accident_stream"])
def test_missing_source_table_raises_error(spark, folder, dataset):
    with pytest.raises(MissingInputError, match="raw_accidents"):
        getattr(SourceTables(spark, folder.path), dataset)
