"""Tests that streaming results match batch results across multiple micro-batches, a failure and a restart."""

import shutil
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from milepost import schemas
from milepost.errors import LakeError
from milepost.maintenance.daily_merge import merge_deliveries
from milepost.plans.build import write_cities, write_star
from milepost.sources import raw_files
from milepost.sources.lake import Lake
from milepost.sources.source_tables import SourceTables
from milepost.sources.table import Table
from milepost.sql_definitions import load_sql_definition
from milepost.streaming import cities, outages, versions
from milepost.streaming.fact import start_fact_append
from tests.support.awkward_tables import (
    generate_edge_case_accidents,
    generate_edge_case_deliveries,
)
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.inspection import list_data_file_paths
from tests.support.rows import (
    make_accident,
    make_accidents_df,
    make_deliveries_df,
    make_delivery,
    collect_sorted_values,
    write_parquet,
)
from tests.support.stops import inject_failure

ACCIDENT_FEED = ("raw_accidents", generate_edge_case_accidents(), schemas.RAW_ACCIDENTS)
DELIVERY_FEED = (
    "accident_updates",
    generate_edge_case_deliveries(),
    schemas.DELIVERIES,
)
NUM_BATCHES = 3


@pytest.fixture
def inbox(spark, tmp_path, awkward_tables) -> SourceTables:
    """Return source tables in a landing folder that initially contains only the census data."""
    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(awkward_tables, "raw_demographics.parquet"), tmp_path / "inbox")
    return SourceTables(spark, str(tmp_path / "inbox"))


def run_in_batches(
    inbox: SourceTables,
    feed: tuple,
    start_query: Callable[[], StreamingQuery],
    changes: int,
) -> None:
    """Land the shuffled rows one file at a time, running the query after each file.

    The second batch fails once it has started the number of table changes given by `changes`, and is then retried.
    """
    table_name, rows, schema = feed
    for batch in range(NUM_BATCHES):
        write_parquet(
            Path(inbox.folder, f"{table_name}.parquet", f"{batch}.parquet"),
            rows[batch::NUM_BATCHES],
            schema,
        )
        if batch == 1:
            with inject_failure(Table, "_publish", call=changes):
                start_query().awaitTermination()
        start_query().awaitTermination()


def assert_table_matches_sql(table: Table, query_name: str, tables_dir: str) -> None:
    assert_matches_sql(
        table.read().drop(*table.partition_by),
        load_sql_definition("streaming", query_name),
        tables_dir,
    )


def test_fact_append_writes_accidents_exactly_once_and_assigns_unique_weather_ids(
    inbox, lake, awkward_tables
):
    write_cities(inbox.census, lake)

    run_in_batches(
        inbox,
        ACCIDENT_FEED,
        lambda: start_fact_append(inbox.accident_stream, lake),
        changes=2,
    )

    columns = [
        "accident_id",
        "year",
        "month",
        "start_time",
        "description",
        *schemas.CITY_KEY,
        *schemas.WEATHER_KEY,
    ]
    reference_sql = f"SELECT {', '.join(columns)} FROM ({load_sql_definition('streaming', 'stream_fact_append')})"
    assert_matches_sql(lake.star().select(*columns), reference_sql, awkward_tables)
    weather_rows = lake.weather_conditions.read().collect()
    assert (
        len(weather_rows)
        == len({row[0] for row in weather_rows})
        == len({row[1:] for row in weather_rows})
    )


def test_compressed_csv_stream_skips_accidents_already_loaded_or_delivered(
    inbox, lake, folder, no_broadcasts
):
    existing_rows = [
        make_accident("old", start_time="2018-01-05"),
        make_accident("built"),
    ]
    write_star(make_accidents_df(*existing_rows), inbox.census, lake)
    merge_deliveries(
        make_deliveries_df(make_delivery(1, "2020-01-01", "left", city="Smallville")),
        lake,
        date(2020, 1, 2),
    )
    new_rows = [
        make_accident("new", description='Two\r\n"quoted"\nlines'),
        make_accident("undated", start_time=None),
    ]
    raw_files.write_accident_csv(
        make_accidents_df(*existing_rows, make_accident("left"), *new_rows, *new_rows),
        folder / "raw",
        compressed=True,
    )

    start_fact_append(
        raw_files.stream_accident_csv(folder / "raw/*.csv.gz"), lake
    ).awaitTermination()

    stored_rows = lake.accidents.read().select("accident_id", "description").collect()
    assert_same_rows(
        stored_rows,
        [(row["id"], row["description"]) for row in existing_rows + new_rows],
    )


def test_upsert_never_overwrites_newer_version_with_older(
    inbox, folder, awkward_tables
):
    def start_query() -> StreamingQuery:
        return versions.start_current_accidents(inbox.delivery_stream, folder)

    run_in_batches(inbox, DELIVERY_FEED, start_query, changes=2)
    assert_table_matches_sql(
        versions.current_accidents_table(folder),
        "stream_accident_upsert",
        awkward_tables,
    )


def test_corrections_retract_counts_from_earlier_batches(inbox, folder, awkward_tables):
    def start_query() -> StreamingQuery:
        return versions.start_daily_state_counts(
            inbox.delivery_stream, inbox.census, folder
        )

    run_in_batches(inbox, DELIVERY_FEED, start_query, changes=2)
    assert_table_matches_sql(
        versions.daily_state_counts_table(folder),
        "stream_daily_state_counts",
        awkward_tables,
    )


def test_alerts_deduplicate_ids_across_batches(inbox, folder, awkward_tables):
    def start_query() -> StreamingQuery:
        return cities.start_city_alerts(inbox.delivery_stream, folder)

    run_in_batches(inbox, DELIVERY_FEED, start_query, changes=2)
    assert_table_matches_sql(
        cities.city_alerts_table(folder), "stream_city_alerts", awkward_tables
    )


def test_late_accidents_extend_and_merge_episodes(inbox, folder, awkward_tables):
    def start_query() -> StreamingQuery:
        return cities.start_city_episodes(inbox.accident_stream, folder)

    run_in_batches(inbox, ACCIDENT_FEED, start_query, changes=1)
    assert_table_matches_sql(
        cities.city_episodes_table(folder), "stream_city_episodes", awkward_tables
    )


def test_late_deliveries_shorten_split_and_cancel_outages(
    inbox, folder, awkward_tables
):
    def start_query() -> StreamingQuery:
        return outages.start_provider_outages(inbox.delivery_stream, folder)

    run_in_batches(inbox, DELIVERY_FEED, start_query, changes=2)
    assert_table_matches_sql(
        outages.provider_outages_table(folder),
        "stream_provider_outages",
        awkward_tables,
    )


def land_feed_file(
    inbox: SourceTables, feed: tuple, file_stem: str, rows: list[dict]
) -> None:
    table_name, _, schema = feed
    write_parquet(
        Path(inbox.folder, f"{table_name}.parquet", f"{file_stem}.parquet"),
        rows,
        schema,
    )


def test_stream_fails_when_checkpoint_does_not_match_tables(inbox, lake, folder):
    write_cities(inbox.census, lake)
    for name in ("first", "second"):
        shutil.copytree(lake.root.path, (folder / f"before {name}").path)
        land_feed_file(inbox, ACCIDENT_FEED, name, [make_accident(name)])
        start_fact_append(inbox.accident_stream, lake).awaitTermination()

    for case, excluded_dir in {
        "lost": "_checkpoints",
        "older": "_checkpoints",
        "unnoted": "_changes",
    }.items():
        shutil.copytree(
            lake.root.path,
            (folder / case).path,
            ignore=shutil.ignore_patterns(excluded_dir),
        )
        if case == "older":
            shutil.copytree(
                (folder / "before second/_checkpoints").path,
                (folder / "older/_checkpoints").path,
            )
        with pytest.raises(LakeError, match="does not belong"):
            start_fact_append(inbox.accident_stream, Lake(folder / case))


def test_single_row_upsert_rewrites_only_one_file(inbox, folder, many_tasks):
    table = versions.current_accidents_table(folder)
    land_feed_file(
        inbox,
        DELIVERY_FEED,
        "history",
        [make_delivery(i, "2020-01-07 10:00", f"A-{i}") for i in range(800)],
    )
    versions.start_current_accidents(inbox.delivery_stream, folder).awaitTermination()
    initial_files = list_data_file_paths(table.folder)

    land_feed_file(
        inbox,
        DELIVERY_FEED,
        "correction",
        [make_delivery(900, "2020-01-08 10:00", "A-7", severity="4")],
    )
    versions.start_current_accidents(inbox.delivery_stream, folder).awaitTermination()

    assert (
        len(initial_files) > 4
        and len(initial_files - list_data_file_paths(table.folder)) == 1
    )
    assert collect_sorted_values(table.read(), "severity") == ["2"] * 799 + ["4"]


def test_batch_reads_only_episode_partitions_for_affected_months(inbox, folder):
    table = cities.city_episodes_table(folder)
    start_times = ["2018-05-01 10:00:00", "2019-01-31 23:40:00", "2019-02-01 00:30:00"]
    land_feed_file(
        inbox,
        ACCIDENT_FEED,
        "history",
        [make_accident(start, start_time=start) for start in start_times],
    )
    cities.start_city_episodes(inbox.accident_stream, folder).awaitTermination()
    # Corrupt the 2018 file so that the stream fails if its partition is not pruned.
    (old_partition_file,) = Path(table.folder.path).glob("month=2018*/*/*.parquet")
    old_partition_file.write_bytes(b"not parquet")

    land_feed_file(
        inbox,
        ACCIDENT_FEED,
        "late",
        [make_accident("late", start_time="2019-02-01 01:30:00")],
    )
    cities.start_city_episodes(inbox.accident_stream, folder).awaitTermination()

    assert collect_sorted_values(
        table.read().filter("year(month) = 2019"), "n_accidents"
    ) == [3]
