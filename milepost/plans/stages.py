"""Standalone queries for each build stage, for debugging where a row was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from milepost.plans import build, dimensions, fact
from milepost.plans.queries import (
    accidents_from_csv,
    build_scratch_lake,
    census_from_json,
)
from milepost.quality.gates import PREVIEW_ROWS
from milepost.schemas import CITY_KEY, FACT_PARTITIONS, WEATHER_KEY
from milepost.sources.lake import create_scratch_lake
from milepost.sources.source_tables import SourceTables


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all accident columns by header from landed CSV files as raw strings. Empty fields become null."""
    return accidents_from_csv(SourceTables(spark, tables_dir))


def scan_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and flatten the census records from landed JSON files."""
    return dimensions.flatten_census(census_from_json(SourceTables(spark, tables_dir)))


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the accident columns required by the build."""
    return fact.select_required_columns(SourceTables(spark, tables_dir).accidents)


def json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the nested census fields into the cities dimension's columns."""
    return dimensions.city_records(SourceTables(spark, tables_dir).census)


def dedup_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the census to one record per city."""
    return dimensions.deduplicate_cities(SourceTables(spark, tables_dir).census)


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the surrogate key assigned to each city."""
    return dimensions.cities_dimension(SourceTables(spark, tables_dir).census).select(
        "city_id", *CITY_KEY
    )


def distinct_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct weather combinations before surrogate keys are assigned."""
    return dimensions.weather_combinations(SourceTables(spark, tables_dir).accidents)


def inner_join_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join raw rows to the persisted cities dimension to add the city id."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.write_cities(source.census, lake)
    joined = fact.with_city_id(source.accidents, lake.cities.read_for_lookup())
    return joined.select("accident_id", *CITY_KEY, "city_id")


def left_join_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join raw rows to the persisted weather dimension. Unmatched rows get a null weather id."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.write_weather(source.accidents, lake)
    joined = fact.with_weather_id(
        source.accidents, lake.weather_conditions.read_for_lookup()
    )
    return joined.select("accident_id", *WEATHER_KEY, "weather_condition_id")


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each row's raw start time, parsed date, and year and month partition values."""
    accidents = SourceTables(spark, tables_dir).accidents.withColumn(
        "raw_start_time", col("start_time")
    )
    parsed = fact.with_date_parts(fact.with_lake_names(accidents))
    return parsed.select(
        "accident_id", "raw_start_time", "start_time", *FACT_PARTITIONS
    )


def partition_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table and read it back, with year and month taken from the partition directories."""
    return build_scratch_lake(SourceTables(spark, tables_dir)).accidents.read()


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the first fact rows by accident id, with city and weather attributes instead of surrogate keys."""
    source = SourceTables(spark, tables_dir)
    df = fact.star_rows(source.accidents, source.census)
    return df.orderBy(length("accident_id"), "accident_id").limit(PREVIEW_ROWS)
