"""Top-N rankings of accidents and streets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from milepost.analytics.severity import accident_count_aggs
from milepost.functions.parsing import is_severe, parse_double, trim_to_null
from milepost.operators.frames import deduplicate_by_id, with_columns_evaluated_once
from milepost.operators.ranking import top_per_key
from milepost.plans.fact import with_lake_names
from milepost.schemas import CITY_KEY


def rank_accidents_by_distance(star: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accidents by miles of road affected per state and year, breaking ties by smallest id."""
    valid_accidents = with_columns_evaluated_once(
        star, distance=parse_double("distance")
    ).filter(isnotnull("year") & (col("distance") > 0))
    detail_cols = ["accident_id", "city_name", "start_date", "distance", "severity"]
    deduplicated = (
        valid_accidents.withColumnRenamed("start_time", "start_date")
        .select("state_code", "year", *detail_cols)
        .distinct()
    )
    ranked = top_per_key(
        deduplicated, ["state_code", "year"], [desc("distance"), "accident_id"], top_n
    )
    return ranked.select("state_code", "year", "place", *detail_cols)


def rank_streets_by_accident_count(accidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's top streets by accident count, with their cumulative share of the city total."""
    deduplicated = deduplicate_by_id(
        accidents,
        "city",
        "state",
        street=(trim_to_null, "street"),
        severe=(is_severe, "severity"),
    )
    street_counts = (
        with_lake_names(deduplicated)
        .dropna()
        .groupBy(*CITY_KEY, "street")
        .agg(*accident_count_aggs())
    )
    totals = street_counts.groupBy(*CITY_KEY).agg(
        F.sum("n_accidents").alias("city_total")
    )
    ranked = top_per_key(
        street_counts, CITY_KEY, [desc("n_accidents"), "street"], top_n
    ).join(totals, list(CITY_KEY))
    share = F.sum("n_accidents").over(
        Window.partitionBy(*CITY_KEY).orderBy("place")
    ) / col("city_total")
    return ranked.select(
        *CITY_KEY,
        "place",
        "street",
        "n_accidents",
        "n_severe",
        share.alias("cumulative_share")
    )
