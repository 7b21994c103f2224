"""Named queries for the maintenance jobs. Each builds a scratch lake and applies updates to it."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from milepost.maintenance import dimensions, history, versions
from milepost.maintenance.daily_merge import (
    merge_deliveries,
    merged_snapshot,
    withdraw_period,
)
from milepost.maintenance.rebuild import rebuild_lake
from milepost.operators.frames import alias_columns
from milepost.plans import build
from milepost.plans.queries import build_scratch_lake
from milepost.quality.deliveries import run_date
from milepost.schemas import CITY_ATTRIBUTES, CITY_KEY, WEATHER_KEY
from milepost.session import run_concurrently
from milepost.sources.lake import Lake, create_scratch_lake
from milepost.sources.scratch import materialize
from milepost.sources.source_tables import SourceTables
from milepost.sources.table import save_table

_BASE_ACCIDENT_COLUMNS = ("accident_id", "year", "month", "start_time", "severity")
MERGED_COLUMNS = (
    *_BASE_ACCIDENT_COLUMNS,
    "distance",
    "description",
    *CITY_KEY,
    "condition",
)

Period = tuple[datetime.datetime, datetime.datetime]
FAULTY_WEEK = (datetime.datetime(2020, 2, 10, 7), datetime.datetime(2020, 2, 17, 7))


def monthly_lake_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the lake from the snapshot with deliveries applied; return monthly row counts before and after."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.build_lake(source.accidents, source.census, lake)
    return rebuild_lake(
        versions.build_next_snapshot(source.accidents, source.deliveries),
        source.census,
        lake,
    )


def daily_accident_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fact table after two daily merges, at the midpoint and the end of the delivery period."""
    return (
        build_merged_lake(SourceTables(spark, tables_dir))
        .star()
        .select(*MERGED_COLUMNS)
    )


def withdraw_deliveries(
    spark: SparkSession, tables_dir: str, period: Period = FAULTY_WEEK
) -> DataFrame:
    """Return the merged fact table after rolling back the deliveries in `period`, with each accident's change type."""
    source = SourceTables(spark, tables_dir)
    lake = build_merged_lake(source)
    before = materialize(
        lake.accidents.read().select("accident_id", lit(True).alias("was_in"))
    )
    affected = withdraw_period(
        source.accidents, source.deliveries, lake, *period
    ).withColumn("affected", lit(True))
    change_type = (
        when(isnull("city_id"), "removed")
        .when(isnull("was_in"), "restored")
        .when(col("affected"), "reverted")
        .otherwise("kept")
    )
    joined = (
        lake.star()
        .join(before, "accident_id", "full")
        .join(affected, "accident_id", "left")
    )
    return joined.select(
        "accident_id", change_type.alias("change"), *MERGED_COLUMNS[1:]
    )


def backfill_after_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the merged fact table after backfilling the current versions of accidents in new census cities."""
    source = SourceTables(spark, tables_dir)
    lake = build_merged_lake(source)
    snapshot = merged_snapshot(source.accidents.distinct(), source.deliveries, lake)
    watermark = dimensions.backfill_cities(snapshot, source.census_releases, lake)
    return lake.star().select(
        *MERGED_COLUMNS, (col("city_id") > watermark).alias("backfilled")
    )


def fact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync a downstream copy of the fact table."""
    source = SourceTables(spark, tables_dir)
    return versions.fact_changes(source.accidents, source.deliveries, source.census)


def weather_dimension_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weather dimension after appending the deliveries' new combinations, with previous and current ids."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.write_weather(source.accidents, lake)
    before = materialize(lake.weather_conditions.read())
    dimensions.append_new_weather_conditions(source.deliveries, lake)
    audit_cols = alias_columns(
        is_new=isnull("previous"), previous_id=col("previous.weather_condition_id")
    )
    with_previous = dimensions.with_previous_row(
        lake.weather_conditions.read(), before, WEATHER_KEY
    )
    return with_previous.select(*WEATHER_KEY, *audit_cols, "weather_condition_id")


def cities_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cities dimension after upserting later census releases, with the action applied to each row."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.write_cities(source.census, lake)
    before = materialize(lake.cities.read())
    dimensions.upsert_cities(source.census_releases, lake)
    is_unchanged = struct(*CITY_ATTRIBUTES) == struct(
        *(f"previous.{name}" for name in CITY_ATTRIBUTES)
    )
    action = (
        when(isnull("previous"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    audit_cols = alias_columns(action=action, previous_id=col("previous.city_id"))
    with_previous = dimensions.with_previous_row(lake.cities.read(), before, CITY_KEY)
    return with_previous.select(*CITY_KEY, *CITY_ATTRIBUTES, *audit_cols, "city_id")


def late_city_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fact rows backfilled from the raw accidents for late-arriving census cities."""
    source = SourceTables(spark, tables_dir)
    lake = build_scratch_lake(source)
    watermark = dimensions.backfill_cities(
        source.accidents, source.census_releases, lake
    )
    return (
        lake.star()
        .filter(col("city_id") > watermark)
        .select(*_BASE_ACCIDENT_COLUMNS, *CITY_KEY, "condition")
    )


def cities_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the SCD type 2 history of each city's census attributes, with validity periods."""
    city_history = history.build_city_history(
        SourceTables(spark, tables_dir).census_releases
    )
    return save_table(
        city_history, create_scratch_lake(spark).root, "cities_history"
    ).read()


def accidents_census_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each accident with its city's census attributes as of the accident date."""
    source = SourceTables(spark, tables_dir)
    return history.join_census_as_of(source.accidents, source.census_releases)


def build_merged_lake(source: SourceTables, accidents: DataFrame | None = None) -> Lake:
    """Build a deduplicated scratch lake from `accidents` (default: the source's) and merge all deliveries in two runs."""
    accidents, lake = (
        source.accidents if accidents is None else accidents
    ), create_scratch_lake(source.spark)

    def write_lake() -> None:
        build.write_dimensions(accidents, source.census, lake)
        lake.accidents.overwrite(
            build.build_fact_from_dimensions(accidents, lake).distinct()
        )

    run_date_range = source.deliveries.agg(F.min(run_date()), F.max(run_date()))
    _, (first_day, last_day) = run_concurrently(
        source.spark, write_lake, run_date_range.first
    )
    for day in (first_day + (last_day - first_day) // 2, last_day) if last_day else ():
        merge_deliveries(source.deliveries, lake, day)
    return lake
