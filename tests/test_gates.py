"""Tests for data quality gates and audits, using intentionally invalid lake data."""

import logging

import pytest
from pyspark.sql.functions import col

from milepost import schemas
from milepost.errors import MissingInputError, QualityError
from milepost.quality import gates
from milepost.quality.chunks import coverage_report
from milepost.quality.integrity import integrity_report
from milepost.quality.validation import write_clean_and_quarantined
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_df,
    collect_sorted_values,
    write_lines,
)


def test_require_rows_counts_across_partitions_and_names_table_in_error(spark, folder):
    spark.range(7).withColumn("year", col("id") % 2).write.partitionBy("year").parquet(
        (folder / "t").path
    )
    df = gates.read_parquet_or_empty(folder / "t")

    assert gates.require_rows("t", df, 7) == 7
    with pytest.raises(QualityError, match="Table t has 7 rows but needs at least 8"):
        gates.require_rows("t", df, 8)


def test_empty_directory_has_no_rows_and_missing_directory_raises(folder):
    with pytest.raises(QualityError, match="has 0 rows"):
        gates.require_rows("empty", gates.read_parquet_or_empty(folder))
    with pytest.raises(MissingInputError):
        gates.read_parquet_or_empty(folder / "nowhere")


def test_describe_table_includes_schema_and_five_rows(spark):
    description = gates.describe_table("t", spark.range(100))
    assert "id: long" in description
    assert description.count("Row(") == 5


def test_row_count_report_logs_table_description_at_warning_level(spark, caplog):
    with caplog.at_level(logging.WARNING, "milepost"):
        gates.row_count_report({"t": spark.range(3)}, [1])
    assert "id: long" in caplog.text and "Row(id=2)" in caplog.text


def test_require_file_count_matches_literal_prefix_and_ignores_marker_files(
    folder, tmp_path
):
    for name in (
        "accidents/a.csv",
        "accidents/deep/b.tmp",
        "accidents_old/c.csv",
        "accidents/_SUCCESS",
        "Accidents/d",
    ):
        write_lines(tmp_path / name, ["x"])
    write_lines(tmp_path / "accidents/empty.csv", [])

    assert gates.require_file_count(folder, "accidents", 4) == 4
    assert gates.require_file_count(folder, "accidents/", 3) == 3
    assert gates.require_file_count(folder, "acc*", 0) == 0
    for expected in (2, 4):
        with pytest.raises(
            QualityError, match=f"has 3 files but should have {expected}"
        ):
            gates.require_file_count(folder, "accidents/", expected)


def test_integrity_report_counts_duplicate_orphan_null_and_unused_keys(lake):
    fact_keys = [
        ("a", 1, 1),
        ("a", 1, None),
        ("b", 9, None),
        ("c", 9, 9),
        ("d", 1, None),
    ]
    fact_rows = [
        dict(zip(("accident_id", "city_id", "weather_condition_id"), keys))
        for keys in fact_keys
    ]
    weather_rows = [{"weather_condition_id": key} for key in (1, 2, 2, 3, 3)]
    lake.accidents.overwrite(make_df(fact_rows, schemas.ACCIDENTS))
    lake.cities.overwrite(
        make_df([{"city_id": key} for key in (1, 1, 2)], schemas.CITIES)
    )
    lake.weather_conditions.overwrite(make_df(weather_rows, schemas.WEATHER_CONDITIONS))

    assert dict(integrity_report(lake).collect()) == {
        "repeated_accident_ids": 1,
        "repeated_city_ids": 1,
        "repeated_weather_ids": 2,
        "orphan_city_refs": 2,
        "orphan_weather_refs": 1,
        "null_weather_refs": 3,
        "unused_cities": 1,
        "unused_weather_conditions": 4,
    }


@pytest.mark.usefixtures("many_tasks")
def test_coverage_report_detects_chunk_overlaps_across_partitions():
    chunk_ranges = [
        (0, 1000),
        *((start, start + 1) for start in range(1, 200)),
        (1005, 1010),
    ]
    records_df = make_df(
        [
            (f"accidents/accidents_{start}_to_{end}.csv", 1, "")
            for start, end in chunk_ranges
        ],
        schemas.CSV_RECORDS,
    )

    gaps = dict(coverage_report(records_df).select("row_from", "gap_before").collect())

    assert gaps == {0: 0, **{start: start - 1000 for start in range(1, 200)}, 1005: 5}


def test_each_id_is_written_once_to_clean_or_quarantine_table(folder):
    rows = [
        make_accident("sound"),
        make_accident("no-rain", precipitation=None),
        make_accident("bad", severity="5", humidity="101"),
    ]

    clean_table, quarantine_table = write_clean_and_quarantined(
        make_accidents_df(*rows, *rows), folder
    )

    assert collect_sorted_values(clean_table.read(), "id") == ["no-rain", "sound"]
    assert quarantine_table.read().select("id", "failures").collect() == [
        ("bad", [("severity", "5"), ("humidity", "101")])
    ]
