"""The streaming jobs as named queries: each processes all available source data and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans.build import write_cities
from milepost.schemas import CITY_KEY, WEATHER_KEY
from milepost.sources.lake import create_scratch_lake
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.source_tables import SourceTables
from milepost.sources.table import Table
from milepost.streaming import cities, outages, versions
from milepost.streaming.fact import start_fact_append


def stream_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fact table built from a stream of raw accidents, each loaded exactly once."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    write_cities(source.census, lake)
    start_fact_append(source.accident_stream, lake).awaitTermination()
    fact_columns = (
        "accident_id",
        "year",
        "month",
        "start_time",
        "severity",
        "description",
        "city_id",
        "weather_condition_id",
    )
    return lake.star().select(*fact_columns, *CITY_KEY, *WEATHER_KEY)


def stream_accident_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version of each accident, upserted from the delivery stream."""
    root = create_scratch_folder(spark, "live")
    versions.start_current_accidents(
        SourceTables(spark, tables_dir).delivery_stream, root
    ).awaitTermination()
    return _read_without_partition_columns(versions.current_accidents_table(root))


def stream_daily_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return accident counts per state and day, where a correction retracts the accident's previous contribution."""
    source = SourceTables(spark, tables_dir)
    root = create_scratch_folder(spark, "live")
    versions.start_daily_state_counts(
        source.delivery_stream, source.census, root
    ).awaitTermination()
    return _read_without_partition_columns(versions.daily_state_counts_table(root))


def stream_city_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return alerts for three-hour windows in which several accidents, at least one severe, start in a city."""
    root = create_scratch_folder(spark, "live")
    cities.start_city_alerts(
        SourceTables(spark, tables_dir).delivery_stream, root
    ).awaitTermination()
    return _read_without_partition_columns(cities.city_alerts_table(root))


def stream_city_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's accidents sessionized into episodes, separated by gaps of more than an hour."""
    root = create_scratch_folder(spark, "live")
    cities.start_city_episodes(
        SourceTables(spark, tables_dir).accident_stream, root
    ).awaitTermination()
    return _read_without_partition_columns(cities.city_episodes_table(root))


def stream_provider_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return provider outages of more than three hours, with the number of catch-up deliveries after each."""
    root = create_scratch_folder(spark, "live")
    outages.start_provider_outages(
        SourceTables(spark, tables_dir).delivery_stream, root
    ).awaitTermination()
    return _read_without_partition_columns(outages.provider_outages_table(root))


def _read_without_partition_columns(table: Table) -> DataFrame:
    return table.read().drop(*table.partition_by)
