"""Star schema audits: key integrity, census conflicts and raw-to-fact reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    year,
    zeroifnull,
)

from milepost.functions.parsing import parse_date
from milepost.operators.frames import alias_columns, union_all
from milepost.plans.dimensions import city_records
from milepost.plans.fact import census_city_lookup, has_weather_key
from milepost.schemas import CITY_ATTRIBUTES, CITY_KEY
from milepost.sources.lake import Lake


def integrity_report(lake: Lake) -> DataFrame:
    """Count duplicate primary keys, orphaned and null foreign keys, and unreferenced dimension rows.

    Parquet does not enforce key constraints. Each check reads one id column and pre-aggregates it before the shuffle.
    """
    fact = lake.accidents.read()
    dimension_count = col("defined")
    reference_count = col("used")
    has_id = isnotnull("id")
    duplicate_count = count_if(has_id & (dimension_count > 1))
    orphan_count = _sum_if(has_id & (dimension_count == 0), reference_count)
    unused_count = _sum_if(~has_id | (reference_count == 0), dimension_count)

    def count_key_usage(dimension: DataFrame, key: str) -> DataFrame:
        primary_keys = dimension.select(
            *alias_columns(id=col(key), defined=lit(1), used=lit(0))
        )
        foreign_keys = fact.select(
            *alias_columns(id=col(key), defined=lit(0), used=lit(1))
        )
        return (
            primary_keys.union(foreign_keys)
            .groupBy("id")
            .agg(
                *alias_columns(
                    defined=F.sum(dimension_count), used=F.sum(reference_count)
                )
            )
        )

    accident_id_counts = fact.groupBy(col("accident_id").alias("id")).agg(
        count("*").alias("defined")
    )
    check_results = [
        accident_id_counts.agg(duplicate_count.alias("repeated_accident_ids")),
        count_key_usage(lake.cities.read(), "city_id").agg(
            *alias_columns(
                repeated_city_ids=duplicate_count,
                orphan_city_refs=orphan_count,
                unused_cities=unused_count,
            )
        ),
        count_key_usage(lake.weather_conditions.read(), "weather_condition_id").agg(
            *alias_columns(
                repeated_weather_ids=duplicate_count,
                orphan_weather_refs=orphan_count,
                unused_weather_conditions=unused_count,
            ),
            _sum_if(~has_id, reference_count).alias("null_weather_refs"),
        ),
    ]
    return union_all(
        result.unpivot([], result.columns, "check_name", "n_found")
        for result in check_results
    )


def reconciliation_report(accidents: DataFrame, census: DataFrame) -> DataFrame:
    """Reconcile raw row counts by state and year: loaded to the fact table, missing a join key, or unmatched."""
    census_cities = (
        census_city_lookup(census).distinct().withColumn("listed", lit(True))
    )
    joined = accidents.join(census_cities, ["city", "state"], "left")
    id_counts = joined.groupBy(
        "id",
        "state",
        *alias_columns(
            year=year(parse_date("start_time")),
            keyless=isnull("city") | isnull("state"),
            kept=isnotnull("listed"),
            has_weather=has_weather_key(),
        ),
    ).agg(count("*").alias("copies"))
    row_count = col("copies")
    is_matched = col("kept")
    is_missing_key = col("keyless")
    totals = id_counts.groupBy("state", "year").agg(
        F.sum(row_count).alias("n_raw"),
        _sum_if(is_missing_key, row_count).alias("n_missing_key"),
        _sum_if(~is_missing_key & ~is_matched, row_count).alias("n_unlisted"),
        _sum_if(is_matched, row_count).alias("n_fact"),
        _sum_if(is_matched, row_count - 1).alias("n_repeats"),
        _sum_if(is_matched & ~col("has_weather"), row_count).alias("n_without_weather"),
    )
    return totals.withColumn("kept_share", col("n_fact") / col("n_raw"))


def census_conflicts(census: DataFrame) -> DataFrame:
    """Return one row per city and attribute with conflicting census values, treating null as a distinct value.

    ``n_agreeing`` is the number of records that match the value retained in the city dimension.
    """
    records = city_records(census).dropna(subset=list(CITY_KEY))
    # Use one column per attribute to preserve types: each row populates its own attribute and leaves the rest null.
    attribute_columns = (
        when(col("figure") == name, col(name)).alias(name) for name in CITY_ATTRIBUTES
    )
    value_counts = (
        records.withColumn("figure", explode(lit(list(CITY_ATTRIBUTES))))
        .groupBy(*CITY_KEY, "figure", *attribute_columns)
        .agg(count("*").alias("n"), F.min("recordid").alias("first_record"))
    )
    is_null = coalesce(*(col(name).cast("string") for name in CITY_ATTRIBUTES)).isNull()
    attribute_stats = value_counts.groupBy(*CITY_KEY, "figure").agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_values"),
        _sum_if(is_null, col("n")).alias("n_null"),
        min_by("n", "first_record").alias("n_agreeing"),
    )
    return attribute_stats.filter(col("n_values") > 1)


def _sum_if(condition: Column, value: Column) -> Column:
    return zeroifnull(F.sum(when(condition, value)))
