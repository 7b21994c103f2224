"""Match accidents excluded from the fact table to census cities by fuzzy name matching or proximity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    length,
    levenshtein,
    lower,
    sequence,
    struct,
    trim,
    when,
)

from milepost.functions.geo import COORDINATE_PARSERS
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.operators.proximity import nearest_within
from milepost.plans.fact import census_city_lookup, filter_to_census_cities
from milepost.schemas import CITY_KEY


def spelling_suggestions(
    accidents: DataFrame, census: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched (city, state) with its row count and the closest census city by edit distance, if any.

    Matching ignores case and leading or trailing spaces. Each distinct spelling is compared once rather than per row,
    and only against census names in the same state whose length differs by at most `max_edits`.
    """
    census_cities = census_city_lookup(census).distinct()
    normalised_city = lower(trim("city"))
    normalised_state = lower(trim("state"))
    unmatched = accidents.groupBy("city", "state").agg(count("*").alias("n_rows"))
    unmatched = unmatched.join(census_cities, ["city", "state"], "left_anti")
    unmatched = unmatched.withColumns(
        {
            "name": normalised_city,
            "code": normalised_state,
            "length": length(normalised_city),
        }
    )
    candidates = census_cities.select(
        *alias_columns(
            suggested_city=col("city"),
            suggested_state_code=col("state"),
            listed_name=normalised_city,
            code=normalised_state,
        ),
        explode(
            sequence(
                length(normalised_city) - max_edits, length(normalised_city) + max_edits
            )
        ).alias("length"),
    )
    is_within_threshold = col("edit_distance") >= 0
    suggestion = when(
        is_within_threshold,
        struct("edit_distance", "suggested_city", "suggested_state_code"),
    )
    return (
        unmatched.join(candidates, ["code", "length"], "left")
        .withColumn("edit_distance", levenshtein("name", "listed_name", max_edits))
        .groupBy("city", "state", "n_rows")
        .agg(F.min(suggestion).alias("best"))
        .select(
            "city",
            "state",
            "n_rows",
            "best.suggested_city",
            "best.suggested_state_code",
            "best.edit_distance",
        )
    )


def nearest_census_cities(
    accidents: DataFrame, census: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Find the nearest census city within `radius_km`, if any, for each unmatched accident with coordinates.

    The census has no coordinates, so each city's centroid is the mean position of its matched accidents.
    """
    matched = deduplicate_by_id(
        filter_to_census_cities(accidents, census),
        "city",
        "state",
        **COORDINATE_PARSERS,
    ).dropna()
    centroids = (
        matched.groupBy("city", "state")
        .agg(avg("lat"), avg("lng"))
        .toDF(*CITY_KEY, "lat", "lng")
    )
    unmatched = deduplicate_by_id(
        accidents.join(census_city_lookup(census), ["city", "state"], "left_anti"),
        **COORDINATE_PARSERS,
    ).dropna()
    nearest = nearest_within(unmatched, centroids, radius_km)
    return nearest.select(col("id").alias("accident_id"), *CITY_KEY, "distance_km")
