"""Volume and lateness metrics for provider deliveries in each daily run."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    trunc,
    when,
)

from milepost.functions import ColumnOrName, as_column
from milepost.functions.clock import HOUR, seconds_to_interval
from milepost.functions.parsing import parse_date
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.operators.ranking import first_per_key

RUN_HOUR = 7


def run_date(received_at: ColumnOrName = "received_at") -> Column:
    """Return the date of the first daily run strictly after a delivery was received."""
    return (as_column(received_at) + seconds_to_interval((24 - RUN_HOUR) * HOUR)).cast(
        "date"
    )


def run_time(day: datetime.date) -> Column:
    """Return the scheduled run timestamp for the given day."""
    return lit(day).cast("timestamp_ntz") + seconds_to_interval(RUN_HOUR * HOUR)


def lateness_report(deliveries: DataFrame, accidents: DataFrame) -> DataFrame:
    """Report delivery counts, new accidents, arrival lag and affected months per daily run and provider.

    The affected months are the fact partitions that the run must rewrite. The exact lower median is computed from a
    histogram of lags in days, which avoids sorting all of a provider's deliveries in a single task.
    """
    run_keys = ["run_date", "provider"]
    deduplicated = deduplicate_by_id(
        deliveries,
        "update_id",
        "received_at",
        "provider",
        start_date=(parse_date, "start_time"),
    )
    first_deliveries = first_per_key(deduplicated, ["id"], ["received_at", "update_id"])
    new_accidents = first_deliveries.join(
        accidents.select("id").distinct(), "id", "left_anti"
    )
    histogram = (
        deduplicated.withColumn("is_new", lit(False))
        .unionByName(new_accidents.withColumn("is_new", lit(True)))
        .groupBy(run_date().alias("run_date"), "provider", "start_date")
        .agg(*alias_columns(n=count_if(~col("is_new")), n_new=count_if("is_new")))
        .withColumn("lag", datediff("run_date", "start_date"))
    )
    n_dated = when(isnotnull("lag"), col("n")).otherwise(0)
    run_window = Window.partitionBy(*run_keys)
    reaches_median = 2 * F.sum(n_dated).over(run_window.orderBy("lag")) >= F.sum(
        n_dated
    ).over(run_window)
    return (
        histogram.withColumn("past_middle", reaches_median)
        .groupBy(*run_keys)
        .agg(
            F.sum("n").alias("n_deliveries"),
            F.sum("n_new").alias("n_new"),
            F.sum(col("n") - n_dated).alias("n_undated"),
            count_distinct(trunc("start_date", "month")).alias("n_months"),
            F.min(when(col("past_middle"), col("lag"))).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
