"""Named queries that run the analytics reports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import (
    correlations,
    dashboards,
    durations,
    incidents,
    maps,
    rankings,
    severity,
    sketches,
    trends,
    weather,
)
from milepost.plans.dimensions import deduplicate_cities
from milepost.plans.fact import filter_to_census_cities, star_rows
from milepost.plans.queries import build_scratch_lake
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.source_tables import SNAPSHOT_DATE_RANGE, SourceTables
from milepost.sources.table import save_table


def star_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lake and aggregate its accidents by state, year and weather condition using SQL."""
    return dashboards.summarize_state_weather(
        build_scratch_lake(SourceTables(spark, tables_dir))
    )


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and read back the summary cube over state, year, severity and condition."""
    cube = dashboards.build_accident_cube(_load_star_rows(spark, tables_dir))
    return save_table(
        cube, create_scratch_folder(spark, "summaries"), "accident_cube"
    ).read()


def city_accident_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly accidents per 100,000 residents for every census city, ranked within its state."""
    return trends.compute_city_rates(
        _load_star_rows(spark, tables_dir),
        _load_cities(spark, tables_dir),
        SNAPSHOT_DATE_RANGE,
    )


def monthly_state_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each state's monthly count, running total, moving average and year-over-year change."""
    return trends.compute_monthly_trend(
        _load_star_rows(spark, tables_dir), SNAPSHOT_DATE_RANGE
    )


def city_spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect spikes in each city's daily accident count against a trailing four-week baseline."""
    return trends.detect_spike_days(
        _load_star_rows(spark, tables_dir), SNAPSHOT_DATE_RANGE
    )


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accidents by state, day of week and hour."""
    return trends.compute_hour_of_week_profile(_load_accidents(spark, tables_dir))


def longest_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten accidents by affected road distance for each state and year."""
    return rankings.rank_accidents_by_distance(_load_star_rows(spark, tables_dir))


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five streets by accident count in each census city."""
    return rankings.rank_streets_by_accident_count(
        _load_census_city_accidents(spark, tables_dir)
    )


def demographic_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate city accident rates and severity with census demographics."""
    return correlations.compute_city_correlations(
        _load_star_rows(spark, tables_dir), _load_cities(spark, tables_dir)
    )


def weather_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations among severity, affected distance and the weather measures."""
    return correlations.compute_measure_correlations(_load_star_rows(spark, tables_dir))


def severity_by_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accidents by severity for each visibility and precipitation band."""
    return severity.count_severity_by_weather_band(_load_star_rows(spark, tables_dir))


def weather_severity_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each weather condition's odds ratio for a severe accident, stratified by city."""
    return severity.compute_condition_odds_ratios(_load_star_rows(spark, tables_dir))


def description_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score description terms by their association with severe accidents."""
    return severity.compute_term_lift(_load_star_rows(spark, tables_dir))


def severe_accident_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine association rules linking weather, daylight and road features to severe accidents."""
    return severity.mine_severity_rules(_load_accidents(spark, tables_dir))


def station_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the weather readings in accident records by station and day."""
    return weather.aggregate_daily_weather(_load_accidents(spark, tables_dir))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wind at accidents per station and direction."""
    return weather.aggregate_wind_by_direction(_load_accidents(spark, tables_dir))


def accident_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each accident's start and end to UTC for comparison across time zones."""
    return durations.compute_utc_times(_load_accidents(spark, tables_dir))


def duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact percentiles of accident clearance time, by census city and severity."""
    return durations.compute_clearance_percentiles(
        _load_census_city_accidents(spark, tables_dir)
    )


def peak_concurrent_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak number of concurrent accidents in each census city."""
    return durations.compute_peak_concurrency(
        _load_census_city_accidents(spark, tables_dir)
    )


def street_disruption_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge overlapping accidents on each street into continuous disruption periods."""
    return durations.merge_disruption_intervals(_load_accidents(spark, tables_dir))


def accident_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accidents per grid cell, with neighbourhood totals and local peaks."""
    return maps.build_density_grid(_load_accidents(spark, tables_dir))


def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots, such as road corridors and city centres."""
    return maps.find_hotspots(_load_accidents(spark, tables_dir))


def secondary_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accidents that, while still active, were followed by others within 1.5 km and two hours."""
    return incidents.find_secondary_accidents(_load_accidents(spark, tables_dir))


def same_incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group reports from different providers within 250 metres and ten minutes into incidents."""
    return incidents.assign_incident_ids(_load_accidents(spark, tables_dir))


def accident_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find chains of accidents on a street, each starting while an earlier one was active."""
    return incidents.find_cascades(_load_accidents(spark, tables_dir))


def approx_distinct_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct streets with accidents by merging sketches stored per state and year."""
    per_state_year = sketches.build_street_sketches(_load_accidents(spark, tables_dir))
    sketch_table = save_table(
        per_state_year, create_scratch_folder(spark, "summaries"), "street_sketches"
    )
    return sketches.estimate_distinct_streets(sketch_table.read())


def approx_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the quantiles of each measure per state."""
    return sketches.estimate_measure_quantiles(_load_star_rows(spark, tables_dir))


def approx_frequent_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find streets with at least 0.1% of all reports nationwide."""
    return sketches.find_frequent_streets(_load_accidents(spark, tables_dir))


def _load_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SourceTables(spark, tables_dir).accidents


def _load_census_city_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = SourceTables(spark, tables_dir)
    return filter_to_census_cities(source.accidents, source.census)


def _load_star_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = SourceTables(spark, tables_dir)
    return star_rows(source.accidents, source.census)


def _load_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate_cities(SourceTables(spark, tables_dir).census)
