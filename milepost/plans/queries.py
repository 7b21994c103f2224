"""Named queries for the landing and build jobs.

Each takes a directory of source tables, runs the job in scratch space and returns the output.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import build, inventory, landing, locations
from milepost.plans.dimensions import weather_dimension
from milepost.plans.export import export_for_warehouse
from milepost.plans.fact import filter_to_census_cities
from milepost.schemas import ACCIDENTS, CITY_KEY, WEATHER_KEY
from milepost.sources import raw_files
from milepost.sources.lake import Lake, Month, create_scratch_lake
from milepost.sources.scratch import create_scratch_folder, scratch_scope
from milepost.sources.source_tables import SourceTables


def split_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the accident source into CSV chunks of 10,000 rows and summarize each written chunk."""
    raw_lake = create_scratch_folder(spark, "raw")
    landing.write_chunks(
        landing.chunks_in_id_order(SourceTables(spark, tables_dir).accidents),
        raw_lake / "accidents",
    )
    return landing.chunk_summary(raw_lake)


def load_raw_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both sources in their original formats and report file and record counts per dataset."""
    source = SourceTables(spark, tables_dir)
    raw_lake = create_scratch_folder(spark, "raw")
    chunks = landing.chunks_in_id_order(source.accidents)
    landing.land_raw_lake(chunks, raw_files.to_json_lines(source.census), raw_lake)
    return landing.landing_report(raw_lake, chunks.count)


def build_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cities dimension from census JSON files."""
    lake = create_scratch_lake(spark)
    build.write_cities(census_from_json(SourceTables(spark, tables_dir)), lake)
    return lake.cities.read()


def build_weather_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the weather dimension from accident CSV files."""
    lake = create_scratch_lake(spark)
    with scratch_scope(spark):
        build.write_weather(accidents_from_csv(SourceTables(spark, tables_dir)), lake)
    return lake.weather_conditions.read()


def build_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact table from accident CSV files and join it to the cities and weather dimensions."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    with scratch_scope(spark):
        build.write_star(accidents_from_csv(source), source.census, lake)
    return lake.star().select(*ACCIDENTS.names, *CITY_KEY, *WEATHER_KEY)


def build_accidents_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the typed fact table with a start timestamp, integer severity and numeric measures."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.write_dimensions(source.accidents, source.census, lake)
    build.write_typed_fact(source.accidents, lake)
    return lake.typed_accidents.read()


def build_analytics_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full build and its quality gates from CSV and JSON files, and return counts per table and month."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    with scratch_scope(spark):
        raw_lake = create_scratch_folder(spark, "raw")
        raw_files.write_accident_csv(source.accidents, raw_lake / "accidents")
        raw_files.write_census_json(source.census, raw_lake / "demographics")
        build.build_from_raw_lake(raw_lake, lake)
    return inventory.table_inventory(lake)


def build_lake_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lake from CSV and JSON text, quarantining malformed records, and count fact rows by city and year."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    build.build_with_quarantine(source.csv_records, source.json_lines, lake)
    return inventory.city_year_inventory(lake)


def read_fact_partitions(
    spark: SparkSession,
    tables_dir: str,
    first: Month = (2018, 12),
    last: Month = (2019, 2),
) -> DataFrame:
    """Write the full fact table, then read only the partitions for a range of months."""
    df = build_scratch_lake(SourceTables(spark, tables_dir)).months(first, last)
    return df.select(
        "accident_id",
        "year",
        "month",
        "start_time",
        "severity",
        "distance",
        "description",
    )


def dense_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weather combinations with deterministic surrogate keys from 1 to N in sort order."""
    return weather_dimension(SourceTables(spark, tables_dir).accidents)


def build_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the locations dimension for the fact table's accidents and count accidents per location."""
    source = SourceTables(spark, tables_dir)
    lake = create_scratch_lake(spark)
    locations.write_locations(
        filter_to_census_cities(source.accidents, source.census), lake
    )
    return locations.location_usage(lake)


def warehouse_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the star schema as one denormalized, typed table for loading into a warehouse."""
    return export_for_warehouse(
        build_scratch_lake(SourceTables(spark, tables_dir)),
        create_scratch_folder(spark, "export"),
    ).read()


def build_scratch_lake(source: SourceTables) -> Lake:
    """Build the star schema from the source tables in scratch space."""
    lake = create_scratch_lake(source.spark)
    build.write_star(source.accidents, source.census, lake)
    return lake


def accidents_from_csv(source: SourceTables) -> DataFrame:
    """Round-trip the accidents through CSV to match what the build reads from the raw lake."""
    raw_lake = create_scratch_folder(source.spark, "raw")
    raw_files.write_accident_csv(source.accidents, raw_lake / "accidents")
    return raw_files.read_accident_csv(raw_lake / raw_files.ACCIDENT_FILES)


def census_from_json(source: SourceTables) -> DataFrame:
    """Round-trip the census through JSON to match what the build reads from the raw lake."""
    raw_lake = create_scratch_folder(source.spark, "raw")
    raw_files.write_census_json(source.census, raw_lake / "demographics")
    return raw_files.read_census_json(raw_lake / raw_files.CENSUS_FILES)
