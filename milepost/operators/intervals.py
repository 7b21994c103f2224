"""Operators on time intervals. Times are integers, and both endpoints are inclusive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    last,
    lit,
    sequence,
    struct,
    when,
)

from milepost.functions.clock import WEEK, slot
from milepost.operators.frames import alias_columns
from milepost.operators.running import with_running_aggregate


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str] = (),
    gap: int = 0,
    slab_width: int = WEEK,
) -> DataFrame:
    """Merge each key's intervals (``start``, ``end``) that are at most `gap` apart, directly or transitively.

    Returns the keys, start, end and the totals of `sum_columns`. Intervals are first merged within time buckets
    of `slab_width`; only the two segments that can touch a bucket's boundaries are then merged across buckets.
    """
    agg_exprs = [
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    starts = (
        intervals.groupBy(*keys, "start")
        .agg(*agg_exprs)
        .withColumn("_slab", slot("start", slab_width))
    )
    starts = with_running_aggregate(
        starts, "_reach", F.max, "end", keys, "_slab", ["start"], include_current=False
    )

    is_new_interval = col("_reach").isNull() | (col("start") > col("_reach") + gap)
    merged_start = F.max(when(is_new_interval, col("start"))).over(
        Window.partitionBy(*keys, "_slab").orderBy("start")
    )
    segments = (
        starts.withColumn("_opened", merged_start)
        .groupBy(*keys, "_slab", "_opened")
        .agg(*agg_exprs)
    )

    is_within_bucket = col("_opened").isNotNull() & (
        slot(col("end") + gap, slab_width) == col("_slab")
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_slab", "_opened")
    return (
        segments.withColumn("_lane", when(is_within_bucket, col("_slab")))
        .withColumn("start", F.max("_opened").over(merge_window))
        .groupBy(*keys, "_lane", "start")
        .agg(*agg_exprs)
        .drop("_lane")
    )


def min_over_covering_intervals(
    timestamps: DataFrame, intervals: DataFrame, keys: Sequence[str], longest: int
) -> DataFrame:
    """For each key and ``moment``, return the minimum ``value`` of the intervals (``start``, ``end``) covering it.

    Timestamps that no interval covers are omitted. No interval may be longer than `longest`.

    To avoid a range join, each interval is decomposed into aligned blocks whose sizes are powers of two.
    Each block stores its minimum value, and a timestamp is equi-joined to its one block of each size.
    """
    block_size = explode(
        array(*(lit(1 << level) for level in range(longest.bit_length())))
    ).alias("_size")
    first_block = ceil(col("start") / col("_size"))
    last_block = floor((col("end") + 1) / col("_size")) - 1
    blocks = (
        intervals.select("*", block_size)
        .filter(first_block <= last_block)
        .withColumn("_block", explode(array_distinct(array(first_block, last_block))))
        .groupBy(*keys, "_size", "_block")
        .agg(F.min("value").alias("value"))
    )
    lookups = timestamps.select("*", block_size).withColumn(
        "_block", floor(col("moment") / col("_size"))
    )
    return (
        lookups.join(blocks, [*keys, "_size", "_block"])
        .groupBy(*keys, "moment")
        .agg(F.min("value").alias("value"))
    )


def lookup_as_of(
    timestamps: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    max_age: int,
    slab_width: int = WEEK,
) -> DataFrame:
    """For each distinct key and ``moment``, look up each column's latest non-null value at or before that time.

    `history` must have one row per key and ``moment``. Each value is returned as a struct (moment, value), or
    null if there is none within `max_age`. Time is bucketed by `slab_width`, and each history row is replicated
    to the buckets in which it is still valid, so a window partition holds only one bucket of one key.
    """
    queries = timestamps.select(*keys, "moment").distinct()
    queries = queries.select(
        "*", *alias_columns(_slab=slot("moment", slab_width), _asked=lit(True))
    )
    valid_buckets = sequence(
        slot("moment", slab_width), slot(col("moment") + max_age, slab_width)
    )
    entries = {
        name: when(col(name).isNotNull(), struct("moment", col(name).alias("value")))
        for name in value_columns
    }
    bucketed_history = history.select(
        *keys, "moment", *alias_columns(_slab=explode(valid_buckets), **entries)
    )

    running_window = (
        Window.partitionBy(*keys, "_slab")
        .orderBy("moment", "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fresh_values = {
        name: when(col("moment") - col(name)["moment"] <= max_age, col(name))
        for name in value_columns
    }
    return (
        queries.unionByName(bucketed_history, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in value_columns
            }
        )
        .filter("_asked")
        .select(*keys, "moment", *alias_columns(**fresh_values))
    )
