"""Tests for lake maintenance, including idempotency and recovery from interrupted runs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.maintenance.compaction import compact
from milepost.maintenance.daily_merge import (
    merge_deliveries,
    merged_snapshot,
    withdraw_period,
)
from milepost.maintenance.dimensions import (
    backfill_cities,
    append_new_weather_conditions,
    upsert_cities,
)
from milepost.maintenance.rebuild import rebuild_lake
from milepost.plans.build import write_star
from milepost.schemas import INT, struct_of
from milepost.sources.lake import Lake
from milepost.sources.table import Table
from tests.support.comparison import assert_same_rows
from tests.support.inspection import list_data_file_paths
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_census_df,
    make_census_record,
    make_deliveries_df,
    make_delivery,
    make_df,
    collect_sorted_values,
)
from tests.support.stops import inject_failure

CENSUS = [make_census_record("r1")]
ACCIDENTS = [
    make_accident("untouched", start_time="2019-01-05"),
    make_accident("moves", start_time="2019-02-05"),
    make_accident("leaves", start_time="2019-03-05"),
    *[make_accident("unlisted", city="Aldergrove")] * 2,
]
DELIVERIES = [
    *[
        make_delivery(
            1,
            "2020-01-01 06:59:59",
            "moves",
            start_time="2019-04-05",
            weather_condition="Fog",
        )
    ]
    * 2,
    make_delivery(2, "2020-01-01 07:00:00", "leaves", city="Smallville"),
    make_delivery(
        4, "2020-01-01 12:00:00", "new", start_time="2019-05-05", severity="4"
    ),
    make_delivery(3, "2020-01-01 12:00:00", "new", start_time="2019-06-05"),
]
EXPECTED_FACT_AFTER_DELIVERIES = [
    ("untouched", 1, "2", "Light Rain"),
    ("moves", 4, "2", "Fog"),
    ("new", 5, "4", "Light Rain"),
]
RELEASES = [
    make_census_record("s1", "2018-01-01", total_population=110_000),
    make_census_record("s2", "2019-01-01", total_population=None),
    make_census_record("s3", "2019-01-01", city="Aldergrove"),
]


@pytest.fixture
def built(lake: Lake) -> Lake:
    write_star(make_accidents_df(*ACCIDENTS), make_census_df(*CENSUS), lake)
    return lake


def collect_fact_rows(lake: Lake) -> list[tuple]:
    return lake.star().select("accident_id", "month", "severity", "condition").collect()


def test_daily_merge_applies_7am_cutoff_and_preserves_other_partitions_and_ids(built):
    deliveries_df = make_deliveries_df(*DELIVERIES)
    files_before = list_data_file_paths(built.accidents.folder)

    assert merge_deliveries(deliveries_df, built, date(2020, 1, 1)) == 1
    unchanged_partitions = {
        path.split("/")[1]
        for path in files_before & list_data_file_paths(built.accidents.folder)
    }
    assert unchanged_partitions == {"month=1", "month=3"}

    assert merge_deliveries(deliveries_df, built, date(2020, 1, 2)) == 3
    assert merge_deliveries(deliveries_df, built, date(2020, 1, 2)) == 0
    assert_same_rows(collect_fact_rows(built), EXPECTED_FACT_AFTER_DELIVERIES)
    weather_df = built.weather_conditions.read().select(
        "weather_condition_id", "condition"
    )
    assert_same_rows(weather_df.collect(), [(1, "Light Rain"), (2, "Fog")])


def test_failed_merge_is_retryable_and_late_delivery_does_not_overwrite_newer_version(
    built,
):
    with inject_failure(Table, "_publish", call=2):
        merge_deliveries(make_deliveries_df(*DELIVERIES), built, date(2020, 1, 2))
    merge_deliveries(make_deliveries_df(*DELIVERIES), built, date(2020, 1, 2))

    late_delivery = make_delivery(9, "2019-12-30 09:00:00", "leaves", severity="1")
    assert (
        merge_deliveries(make_deliveries_df(late_delivery), built, date(2020, 1, 3))
        == 1
    )
    assert_same_rows(collect_fact_rows(built), EXPECTED_FACT_AFTER_DELIVERIES)


def test_withdraw_rolls_back_only_the_period_and_excludes_it_from_later_merges(built):
    deliveries_df = make_deliveries_df(
        make_delivery(1, "2020-01-01 06:59:59", "moves", start_time="2019-04-05"),
        make_delivery(2, "2020-01-01 07:00:00", "moves", start_time="2019-05-05"),
        make_delivery(3, "2020-01-01 08:00:00", "leaves", city="Smallville"),
        make_delivery(4, "2020-01-01 09:00:00", "only-faulty"),
        make_delivery(5, "2020-01-01 10:00:00", "mended", start_time="2019-06-05"),
        make_delivery(6, "2020-01-02 07:00:00", "mended", start_time="2019-07-05"),
    )
    merge_deliveries(deliveries_df, built, date(2020, 1, 3))
    files_before = list_data_file_paths(built.accidents.folder)
    withdraw_args = (
        make_accidents_df(*ACCIDENTS),
        deliveries_df,
        built,
        datetime(2020, 1, 1, 7),
        datetime(2020, 1, 2, 7),
    )

    with inject_failure(Table, "_publish"):
        withdraw_period(*withdraw_args)
    assert collect_sorted_values(withdraw_period(*withdraw_args), "accident_id") == [
        "leaves",
        "moves",
        "only-faulty",
    ]

    month_by_id = dict(built.star().select("accident_id", "month").collect())
    assert (
        month_by_id == {"untouched": 1, "leaves": 3, "moves": 4, "mended": 7}
        and built.accidents.read().count() == 4
    )
    assert {
        path.split("/")[1]
        for path in files_before & list_data_file_paths(built.accidents.folder)
    } == {"month=1", "month=7"}

    late_deliveries = [
        make_delivery(7, "2020-01-01 12:00:00", "untouched"),
        make_delivery(8, "2019-12-31 12:00:00", "leaves"),
    ]
    assert (
        merge_deliveries(
            deliveries_df.union(make_deliveries_df(*late_deliveries)),
            built,
            date(2020, 1, 4),
        )
        == 1
    )
    assert dict(
        built.star().select("accident_id", "month").collect()
    ) == month_by_id | {"leaves": 2}


def test_rebuild_clears_stale_partitions_and_merge_history(built):
    deliveries_df = make_deliveries_df(DELIVERIES[0])
    merge_deliveries(deliveries_df, built, date(2020, 1, 1))

    changes_df = rebuild_lake(
        make_accidents_df(ACCIDENTS[1]), make_census_df(*CENSUS), built
    )

    assert_same_rows(
        changes_df.collect(),
        [(2019, 1, 1, 0), (2019, 2, 0, 1), (2019, 3, 1, 0), (2019, 4, 1, 0)],
    )
    assert merged_snapshot(make_accidents_df(), deliveries_df, built).collect() == []


def test_appending_weather_conditions_with_nulls_is_idempotent(built):
    new_accidents_df = make_accidents_df(
        make_accident(
            "a", weather_condition=None, wind_direction=None, airport_code=None
        )
    )
    append_new_weather_conditions(new_accidents_df, built)
    files_before = list_data_file_paths(built.weather_conditions.folder)

    append_new_weather_conditions(new_accidents_df, built)

    assert list_data_file_paths(built.weather_conditions.folder) == files_before
    expected = [(1, "Light Rain", "SW", "KASH"), (2, None, None, None)]
    assert_same_rows(built.weather_conditions.read().collect(), expected)


def test_census_release_preserves_city_ids_and_backfills_new_city_once(built):
    accidents_df = make_accidents_df(*ACCIDENTS)
    releases_df = make_census_df(*RELEASES)
    files_before = list_data_file_paths(built.accidents.folder)
    upsert_cities(releases_df, built)
    with inject_failure(Table, "_close"):
        backfill_cities(accidents_df, releases_df, built)

    for _ in range(2):
        upsert_cities(releases_df, built)
        backfill_cities(accidents_df, releases_df, built)

    cities_df = built.cities.read().select("city_id", "city_name", "total_population")
    assert_same_rows(
        cities_df.collect(), [(1, "Ashford", None), (2, "Aldergrove", 100_000)]
    )
    assert collect_sorted_values(built.accidents.read(), "accident_id") == sorted(
        row["id"] for row in ACCIDENTS
    )
    assert files_before < list_data_file_paths(built.accidents.folder)


def test_backfill_after_daily_merge_uses_corrected_versions(built):
    deliveries_df = make_deliveries_df(
        make_delivery(1, "2020-01-01 01:00:00", "unlisted", city="Ashford"),
        make_delivery(2, "2020-01-01 02:00:00", "moves", city="Aldergrove"),
        make_delivery(3, "2020-02-01 02:00:00", "not-merged-yet", city="Aldergrove"),
    )
    merge_deliveries(deliveries_df, built, date(2020, 1, 1))

    backfill_cities(
        merged_snapshot(make_accidents_df(*ACCIDENTS), deliveries_df, built),
        make_census_df(*RELEASES),
        built,
    )

    expected = [
        ("untouched", "Ashford"),
        ("leaves", "Ashford"),
        ("unlisted", "Ashford"),
        ("moves", "Aldergrove"),
    ]
    assert_same_rows(
        built.star().select("accident_id", "city_name").collect(), expected
    )


def test_compaction_minimizes_file_count_and_preserves_rows_after_failure(folder):
    table = Table(
        folder, "t", struct_of(n=INT, month=INT), ["month"], max_rows_per_file=10
    ).create_if_missing()
    single_file_rows = [(0, 3)]
    fragmented_rows = [*((n, 1) for n in range(6)), (0, None)]
    for rows in (single_file_rows, *[fragmented_rows] * 4):
        table.append(make_df(rows, table.schema))
    files_before = list_data_file_paths(table.folder)

    with inject_failure(Table, "_close"):
        compact(table)
    assert compact(table) == []

    files_after = list_data_file_paths(table.folder)
    assert sorted(
        pq.read_metadata(Path(table.folder.path, path)).num_rows for path in files_after
    ) == [1, 4, 4, 10, 10]
    assert [path.partition("/")[0] for path in files_before & files_after] == [
        "month=3"
    ]
    assert_same_rows(table.read().collect(), single_file_rows + fragmented_rows * 4)
