"""Detect data drift that row counts miss, such as new spellings or zeros replacing nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    isnotnull,
    lit,
    month,
    struct,
    trunc,
    when,
    year,
)

from milepost.functions.parsing import parse_date, is_plain_decimal
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.schemas import MEASURES
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize

CATEGORICAL_COLUMNS = (
    "severity",
    "state",
    "timezone",
    "wind_direction",
    "weather_condition",
)


def monthly_drift(accidents: DataFrame) -> DataFrame:
    """Compare each column's category distribution month over month, where both months have dated accidents.

    Measures are bucketed into zero, number and text; other columns use their raw values. Null is always a category.
    ``n_unseen`` counts accidents in categories absent from the previous month. ``shift`` is the total variation
    distance (0 to 1). ``top_gain`` is the non-null category whose share grew most, with ties broken by lowest value.
    """
    classifiers = {name: (_classify_numeric_text, name) for name in MEASURES}
    deduplicated = deduplicate_by_id(
        accidents, *CATEGORICAL_COLUMNS, date=(parse_date, "start_time"), **classifiers
    )
    dated = deduplicated.withColumn("period", trunc("date", "month")).dropna(
        subset="period"
    )
    unpivoted = dated.unpivot(
        "period", [*CATEGORICAL_COLUMNS, *classifiers], "column_name", "category"
    )
    counts = unpivoted.groupBy("column_name", "period", "category").count()

    # Emit each count for both its own month and the next to avoid a self-join.
    current_month = struct(
        *alias_columns(period=col("period"), now=col("count"), before=lit(0))
    )
    next_month = struct(
        *alias_columns(period=add_months("period", 1), now=lit(0), before=col("count"))
    )
    month_keys = ["column_name", "period"]
    grouped = counts.select(
        "column_name", "category", inline(array(current_month, next_month))
    ).groupBy(*month_keys, "category")
    paired_counts = materialize(
        grouped.agg(*alias_columns(now=F.sum("now"), before=F.sum("before")))
    )
    totals = paired_counts.groupBy(*month_keys).agg(
        *alias_columns(n_accidents=F.sum("now"), n_before=F.sum("before"))
    )
    joined = paired_counts.join(
        broadcast_if_small(
            materialize(totals.filter("n_accidents > 0 AND n_before > 0"))
        ),
        month_keys,
    )

    # Scale the change in share by both monthly totals so that it is an exact integer.
    current_count, previous_count = (
        col(name).cast("decimal(18, 0)") for name in ("now", "before")
    )
    scaled_delta = current_count * col("n_before") - previous_count * col("n_accidents")
    gain_sort_key = when(
        (scaled_delta > 0) & isnotnull("category"), struct(-scaled_delta, "category")
    )
    metrics = alias_columns(
        n_unseen=F.sum(when(previous_count == 0, col("now")).otherwise(0)),
        shift=F.sum(F.abs(scaled_delta)).cast("double")
        / col("n_accidents")
        / col("n_before")
        / 2,
        top_gain=F.min(gain_sort_key)["category"],
    )
    date_parts = alias_columns(year=year("period"), month=month("period"))
    return joined.groupBy("column_name", *date_parts, "n_accidents", "n_before").agg(
        *metrics
    )


def _classify_numeric_text(name: str) -> Column:
    text = col(name)
    category = when(text.rlike(r"\A-?0++(?:\.0++)?\z"), "zero").when(
        is_plain_decimal(text), "number"
    )
    return category.when(text.isNotNull(), "text")
