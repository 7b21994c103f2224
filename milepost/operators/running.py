"""Running aggregates that scale to large or skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit


def with_running_aggregate(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value_column: str,
    keys: Sequence[str],
    slab: str,
    order: Sequence[str],
    include_current: bool = True,
) -> DataFrame:
    """Add the running ``F.sum``, ``F.min`` or ``F.max`` of `value_column` per key. `order` columns must be non-null.

    A plain window would sort all of a key's rows in one task. Instead, the `slab` column, which must be
    non-decreasing in `order`, splits them into buckets that run in parallel. Each bucket is seeded with one extra
    row holding the aggregate of the preceding buckets, so the per-key window sees only one row per bucket.
    """
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(slab)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = df.groupBy(*keys, slab).agg(
        agg_func(value_column).alias(value_column)
    )
    seed_rows = bucket_totals.select(
        *keys, slab, agg_func(value_column).over(preceding_buckets).alias(value_column)
    )
    seed_rows = seed_rows.filter(col(value_column).isNotNull())
    running_window = (
        Window.partitionBy(*keys, slab)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        df.withColumn("_is_input", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_column, agg_func(value_column).over(running_window))
        .filter("_is_input")
        .drop("_is_input")
    )
