"""Factors associated with severe accidents: weather, road features and description terms."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.parsing import (
    SEVERITIES,
    is_severe,
    parse_double,
    parse_severity,
)
from milepost.functions.text import extract_words
from milepost.operators.frames import (
    deduplicate_by_id,
    alias_columns,
    with_columns_evaluated_once,
)
from milepost.operators.itemsets import find_frequent_itemsets
from milepost.schemas import CITY_KEY
from milepost.sources.scratch import materialize

# Feature columns for association rules: high-cardinality first, then low-cardinality.
RULE_COLUMNS = (
    ("state", "weather_condition", "wind_direction"),
    ("crossing", "junction", "side", "sunrise_sunset", "traffic_signal"),
)


def accident_count_aggs() -> list[Column]:
    """Return the ``n_accidents`` and ``n_severe`` aggregate expressions. Requires a ``severe`` column."""
    return alias_columns(n_accidents=count("*"), n_severe=count_if("severe"))


def count_severity_by_weather_band(star: DataFrame) -> DataFrame:
    """Count accidents by severity for each visibility (miles) and precipitation (inches) band."""
    parsed = with_columns_evaluated_once(
        star,
        visibility=parse_double("visibility"),
        precipitation=parse_double("precipitation"),
    )
    visibility = col("visibility")
    precip = col("precipitation")
    visibility_band = (
        when(visibility >= 5, "good")
        .when(visibility >= 1, "reduced")
        .when(visibility >= 0, "poor")
    )
    precip_band = (
        when(precip >= 0.1, "heavy").when(precip > 0, "light").when(precip == 0, "none")
    )
    bands = alias_columns(
        visibility_band=visibility_band.otherwise("unknown"),
        precipitation_band=precip_band.otherwise("unknown"),
    )
    return parsed.groupBy(*bands).agg(
        count("*").alias("n_accidents"),
        *(
            count_if(col("severity") == level).alias(f"severity_{level}")
            for level in SEVERITIES
        ),
        count_if(parse_severity().isNull()).alias("severity_other"),
    )


def compute_condition_odds_ratios(star: DataFrame) -> DataFrame:
    """Compute each weather condition's Mantel-Haenszel odds ratio for a severe accident, stratified by city.

    Stratifying controls for confounding, so a snowy city with dangerous roads does not inflate the ratio for snow.
    """
    valid_accidents = star.filter(
        col("severity").isin(*SEVERITIES) & isnotnull("condition")
    )
    deduplicated = valid_accidents.select(
        "accident_id", *CITY_KEY, "condition", is_severe().alias("severe")
    ).distinct()
    counts = deduplicated.groupBy(*CITY_KEY, "condition").agg(*accident_count_aggs())

    city_window = Window.partitionBy(*CITY_KEY)
    severe = col("n_severe").cast("double")
    mild = col("n_accidents") - col("n_severe")
    unexposed_severe = F.sum(severe).over(city_window) - severe
    unexposed_mild = F.sum(mild).over(city_window) - mild
    total = F.sum("n_accidents").over(city_window)
    terms = counts.withColumns(
        {
            "raises": severe * unexposed_mild / total,
            "lowers": mild * unexposed_severe / total,
        }
    )
    return terms.groupBy("condition").agg(
        *alias_columns(n_accidents=F.sum("n_accidents"), n_severe=F.sum("n_severe")),
        try_divide(F.sum("raises"), F.sum("lowers")).alias("odds_ratio"),
    )


def compute_term_lift(star: DataFrame, min_accidents: int = 5) -> DataFrame:
    """Compute each description term's accident count, severe count and lift over the overall severe rate."""
    deduplicated = star.select(
        "accident_id", "description", is_severe().alias("severe")
    ).distinct()
    base_rate = deduplicated.agg(avg(col("severe").cast("int"))).scalar()
    terms = deduplicated.select(
        explode(array_distinct(extract_words("description"))).alias("term"), "severe"
    )
    counts = (
        terms.groupBy("term")
        .agg(*accident_count_aggs())
        .filter(col("n_accidents") >= min_accidents)
    )
    return counts.withColumn(
        "lift", try_divide(col("n_severe") / col("n_accidents"), base_rate)
    )


def mine_severity_rules(accidents: DataFrame, one_in: int = 200) -> DataFrame:
    """Mine rules for severe accidents, with a minimum support of 1 / `one_in` of accidents with a valid severity.

    ``items`` is the antecedent, e.g. ``junction=True;side=R``; ``confidence`` is the severe rate among matching
    accidents, and ``lift`` is that rate divided by the overall severe rate.
    """
    columns = sorted(name for stage in RULE_COLUMNS for name in stage)
    valid_accidents = deduplicate_by_id(
        accidents.filter(col("severity").isin(*SEVERITIES)),
        *columns,
        severe=(is_severe, "severity"),
    )
    counts = materialize(valid_accidents.groupBy(*columns).agg(*accident_count_aggs()))
    total, total_severe = counts.agg(
        zeroifnull(F.sum("n_accidents")), zeroifnull(F.sum("n_severe"))
    ).first()
    rules = find_frequent_itemsets(
        counts, RULE_COLUMNS, "n_severe", math.ceil(total / one_in)
    )

    items = array_compact(array(*(concat(lit(f"{name}="), name) for name in columns)))
    confidence = col("n_severe") / col("n_accidents")
    return rules.select(
        *alias_columns(items=array_join(items, ";"), n_items=size(items)),
        "n_accidents",
        "n_severe",
        *alias_columns(
            confidence=confidence,
            lift=try_divide(confidence * total, lit(total_severe)),
        ),
    ).filter(col("n_items") > 0)
