"""Named queries that run the permissive readers, quality gates and audits on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from milepost.plans.dimensions import flatten_census
from milepost.plans.queries import build_scratch_lake
from milepost.quality import chunks, deliveries, gates, integrity, places, quarantine
from milepost.quality.drift import monthly_drift
from milepost.quality.profile import column_profile
from milepost.quality.stations import detect_fault_periods
from milepost.quality.validation import write_clean_and_quarantined
from milepost.quality.weather_gaps import compute_weather_fills
from milepost.sources.csv_records import parse_records, valid_accidents
from milepost.sources.json_lines import (
    profile_json_schema,
    parse_lines,
    extract_valid_census_records,
)
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.source_tables import SourceTables

# A full delivery contains just under three million accidents in chunks of 10,000, and one census file.
EXPECTED_FILE_COUNTS = {"accidents": 298, "demographics": 1}
MIN_ROW_COUNTS = (1, 1_000_000)


def scan_accident_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the required columns of each valid CSV record, mapped using its file's header."""
    return valid_accidents(parse_records(SourceTables(spark, tables_dir).csv_records))


def quarantine_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unparseable CSV records and return them with their rejection reasons."""
    parsed = parse_records(SourceTables(spark, tables_dir).csv_records)
    return quarantine.quarantine_csv(parsed, create_scratch_folder(spark, "quarantine"))


def scan_demographics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse census JSON lines into flat, typed records, quarantining malformed lines and logging their count."""
    parsed = parse_lines(SourceTables(spark, tables_dir).json_lines)
    quarantine.quarantine_json(parsed, create_scratch_folder(spark, "quarantine"))
    return flatten_census(extract_valid_census_records(parsed))


def census_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the types and record count of every field in the raw census export, including nested fields."""
    return profile_json_schema(SourceTables(spark, tables_dir).json_lines)


def source_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report month-over-month data drift for each source column."""
    return monthly_drift(SourceTables(spark, tables_dir).accidents)


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each CSV file's header as standard, drifted, unusable or missing."""
    return chunks.header_report(SourceTables(spark, tables_dir).csv_records)


def chunk_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report missing, overlapping and incomplete chunks based on the row ranges in their file names."""
    return chunks.coverage_report(SourceTables(spark, tables_dir).csv_records)


def file_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each raw-lake prefix has exactly the file count expected for a full delivery."""
    source = SourceTables(spark, tables_dir)
    files = source.csv_records.select("file_name").union(
        source.json_lines.select("file_name")
    )
    return gates.file_count_report(files, EXPECTED_FILE_COUNTS)


def row_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each written lake table has at least one row, and at least a million."""
    lake = build_scratch_lake(SourceTables(spark, tables_dir))
    return gates.row_count_report(
        {table.name: table.read() for table in lake.tables}, MIN_ROW_COUNTS
    )


def lake_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report duplicate keys, orphaned foreign keys and unreferenced dimension rows in a newly built lake."""
    return integrity.integrity_report(
        build_scratch_lake(SourceTables(spark, tables_dir))
    )


def raw_to_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile raw and fact table row counts by state and year, breaking down dropped rows by reason."""
    source = SourceTables(spark, tables_dir)
    return integrity.reconciliation_report(source.accidents, source.census)


def city_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report attributes with conflicting values across a city's census records."""
    return integrity.census_conflicts(SourceTables(spark, tables_dir).census)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile nulls, cardinality and formatting anomalies in each raw accident column."""
    return column_profile(SourceTables(spark, tables_dir).accidents)


def validate_accident_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split accidents into clean and quarantined tables and return one row per invalid value."""
    _, quarantine_table = write_clean_and_quarantined(
        SourceTables(spark, tables_dir).accidents,
        create_scratch_folder(spark, "validated"),
    )
    return quarantine_table.read().select(
        col("id").alias("accident_id"), inline("failures")
    )


def unmatched_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the cities excluded from the fact table, with spelling suggestions from the census."""
    source = SourceTables(spark, tables_dir)
    return places.spelling_suggestions(source.accidents, source.census)


def nearest_listed_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest census city within 100 km of each accident excluded from the fact table."""
    source = SourceTables(spark, tables_dir)
    return places.nearest_census_cities(source.accidents, source.census)


def fill_missing_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each missing weather measure with the station's latest value from the preceding 24 hours."""
    return compute_weather_fills(SourceTables(spark, tables_dir).accidents)


def station_fault_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect periods of station readings that are out of range, stuck, seasonal outliers or drifting from neighbours."""
    return detect_fault_periods(SourceTables(spark, tables_dir).accidents)


def delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the volume and lateness of each provider's deliveries for each daily 7 am run."""
    source = SourceTables(spark, tables_dir)
    return deliveries.lateness_report(source.deliveries, source.accidents)
