"""Tests for the star schema build, using inputs small enough to verify by hand."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from milepost.errors import MissingInputError, QualityError
from milepost.plans import build
from milepost.plans.dimensions import weather_combinations
from milepost.plans.fact import star_rows
from milepost.schemas import ACCIDENT_HEADERS
from milepost.sources.lake import Lake, create_scratch_lake
from milepost.sources.raw_files import read_accident_csv
from milepost.sources.source_tables import SourceTables
from tests.support.comparison import assert_same_rows
from tests.support.inspection import list_data_file_paths, get_query_plan
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_census_df,
    make_census_record,
    csv_records,
    collect_sorted_values,
    write_lines,
)
from tests.support.stops import inject_failure

CENSUS = [
    make_census_record("r2", total_population=1),
    make_census_record("r1", total_population=None),
    make_census_record("r3", state_code="TX", state="Texas"),
    make_census_record("r4", city=None),
]
ACCIDENTS = [
    make_accident("twice"),
    make_accident("twice"),
    make_accident("texas", state="TX", start_time="2018-12-31 23:59:59"),
    make_accident("undated", start_time="unknown"),
    make_accident("no-wind", wind_direction=None),
    make_accident("small-town", city="Smallville", weather_condition="Hail"),
    make_accident("capitals", city="ASHFORD"),
    make_accident("no-city", city=None),
]
EXPECTED_FACT_IDS = ["no-wind", "texas", "twice", "twice", "undated"]


def build_into(
    lake: Lake, accidents: list[dict] = ACCIDENTS, run_id: str | None = None
) -> Lake:
    build.build_lake(
        make_accidents_df(*accidents), make_census_df(*CENSUS), lake, run_id
    )
    return lake


def list_dimension_files(lake: Lake) -> set[str]:
    return list_data_file_paths(lake.cities.folder) | list_data_file_paths(
        lake.weather_conditions.folder
    )


@pytest.fixture(scope="module")
def built(spark) -> Lake:
    return build_into(create_scratch_lake(spark))


def test_city_dimension_takes_all_attributes_from_first_record(built):
    cities_df = built.cities.read().select(
        "city_id", "city_name", "state_code", "total_population"
    )
    expected = [
        (1, None, "OH", 100_000),
        (2, "Ashford", "OH", None),
        (3, "Ashford", "TX", 100_000),
    ]
    assert_same_rows(cities_df.collect(), expected)


def test_weather_dimension_covers_dropped_accidents_and_combinations_with_nulls(built):
    expected = [
        (1, "Hail", "SW", "KASH"),
        (2, "Light Rain", None, "KASH"),
        (3, "Light Rain", "SW", "KASH"),
    ]
    assert_same_rows(built.weather_conditions.read().collect(), expected)


def test_fact_table_keeps_duplicates_and_null_dates_and_drops_unmatched_cities(built):
    fact_df = built.accidents.read().select(
        "accident_id", "start_time", "distance", "city_id", "weather_condition_id"
    )
    expected = [
        ("twice", date(2019, 2, 8), "0.010", 2, 3),
        ("twice", date(2019, 2, 8), "0.010", 2, 3),
        ("texas", date(2018, 12, 31), "0.010", 3, 3),
        ("undated", None, "0.010", 2, 3),
        ("no-wind", date(2019, 2, 8), "0.010", 2, None),
    ]
    assert_same_rows(fact_df.collect(), expected)


def test_lake_is_plain_parquet_with_one_file_per_small_partition(spark, built):
    null_partition = "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__"
    partition_dirs = sorted(
        path.rpartition("/")[0] for path in list_data_file_paths(built.accidents.folder)
    )

    assert partition_dirs == ["year=2018/month=12", "year=2019/month=2", null_partition]
    for table in built.tables:
        assert sorted(spark.read.parquet(table.folder.path).dtypes) == sorted(
            table.read().dtypes
        )


def test_star_join_from_lake_matches_star_join_from_sources(built):
    expected_df = star_rows(make_accidents_df(*ACCIDENTS), make_census_df(*CENSUS))
    assert_same_rows(
        built.star().select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_fact_build_uses_broadcast_joins_and_prunes_street_column(
    spark, built, sample_tables
):
    plan = get_query_plan(
        build.build_fact_from_dimensions(
            SourceTables(spark, sample_tables).accidents, built
        )
    )

    assert "BroadcastHashJoin Inner" in plan and "BroadcastHashJoin LeftOuter" in plan
    assert "hashpartitioning" not in plan
    assert "street" not in plan


def test_weather_dimension_reads_only_three_columns(spark, sample_tables):
    plan = get_query_plan(
        weather_combinations(SourceTables(spark, sample_tables).accidents)
    )
    assert (
        "ReadSchema: struct<airport_code:string,wind_direction:string,weather_condition:string>"
        in plan
    )


def test_month_range_read_prunes_other_partitions(built, lake):
    lake.accidents.overwrite(built.accidents.read())
    # Corrupt the 2019 files so the read fails if their partitions are not pruned.
    for file in Path(lake.accidents.folder.path).glob("year=2019/*/*.parquet"):
        file.write_bytes(b"not parquet")

    assert collect_sorted_values(lake.months((2018, 11), (2019, 1)), "accident_id") == [
        "texas"
    ]


def test_fact_build_requires_city_dimension(lake):
    with pytest.raises(MissingInputError, match="cities"):
        build.write_fact(make_accidents_df(*ACCIDENTS), lake)


def test_empty_fact_table_fails_build(lake):
    with pytest.raises(QualityError, match="accidents has 0 rows"):
        build_into(lake, [make_accident("small-town", city="Smallville")])


def test_failed_step_is_retried_once(lake):
    with mock.patch.object(
        build, "write_fact", wraps=build.write_fact, side_effect=[OSError, mock.DEFAULT]
    ):
        build_into(lake)
    assert (
        collect_sorted_values(lake.accidents.read(), "accident_id") == EXPECTED_FACT_IDS
    )


def test_interrupted_rebuild_does_not_join_stale_facts_to_new_dimension_keys(lake):
    build_into(lake)
    with inject_failure(build, "write_fact"):
        build_into(lake, [make_accident("only", weather_condition="Fog")])

    with pytest.raises(MissingInputError, match="accidents"):
        lake.star()


def test_build_failure_on_invalid_input_preserves_existing_lake(lake, folder, tmp_path):
    build_into(lake)
    write_lines(tmp_path / "a.csv", csv_records([make_accident("A-1")]))
    write_lines(
        tmp_path / "b.csv",
        csv_records([make_accident("A-2")], list(ACCIDENT_HEADERS)[::-1]),
    )

    with pytest.raises(Exception, match="CSV header does not conform"):
        build.build_lake(
            read_accident_csv(folder / "*.csv"),
            make_census_df(make_census_record("r9", city="Other")),
            lake,
        )

    assert collect_sorted_values(lake.star(), "accident_id") == EXPECTED_FACT_IDS


def test_star_query_prunes_unused_date_column(spark, sample_tables):
    source = SourceTables(spark, sample_tables)
    assert "start_time" not in get_query_plan(
        star_rows(source.accidents, source.census).select("severity")
    )


def test_resumed_run_reuses_completed_tables_and_new_run_overwrites_all(lake):
    with inject_failure(build, "write_fact"):
        build_into(lake, run_id="2020/01")
    completed_files = list_dimension_files(lake)
    build.write_fact(make_accidents_df(*ACCIDENTS[:1]), lake)

    build_into(lake, run_id="2020/01")
    assert list_dimension_files(lake) == completed_files
    assert (
        collect_sorted_values(lake.accidents.read(), "accident_id") == EXPECTED_FACT_IDS
    )

    build_into(lake, [make_accident("only", start_time="2020-01-01")], run_id="2020/02")
    assert list_dimension_files(lake).isdisjoint(completed_files)
    assert collect_sorted_values(lake.accidents.read(), "accident_id") == ["only"]
