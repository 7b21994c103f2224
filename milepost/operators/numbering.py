"""Globally ordered row numbers and keys, without a single-partition sort."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from milepost.functions import ColumnOrName
from milepost.sources.scratch import materialize

# monotonically_increasing_id stores the row number within the partition in the lower 33 bits.
_ROW_BITS = 33


def with_sort_key(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a unique bigint that increases, with gaps, in the given order (ascending, nulls first).

    Each task sorts and numbers one range partition. The result is materialized so that losing an
    executor cannot cause the range boundaries to be recomputed.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )


def range_partition_id(sort_key: str) -> Column:
    """Extract the range partition id from a key generated by `with_sort_key`."""
    return shiftright(sort_key, _ROW_BITS).cast("int")


def aggregate_preceding_ranges(
    keyed_df: DataFrame,
    sort_key: str,
    agg_expr: Column,
    combine: Callable[[int, int], int],
) -> Column:
    """For rows from `with_sort_key`, combine a bigint aggregate over all preceding range partitions, starting from 0.

    Collects one value per partition to the driver. A single input file is a single partition, so nothing precedes it.
    """
    if len(keyed_df.inputFiles()) == 1:
        return lit(0).cast("bigint")
    partition_totals = dict(
        keyed_df.groupBy(range_partition_id(sort_key)).agg(agg_expr).collect()
    )
    prefix_totals = accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        combine,
        initial=0,
    )
    # A string literal takes one Py4J call to reach the JVM, whereas a list takes one per element.
    return split(lit(",".join(map(str, prefix_totals))), ",").cast("array<bigint>")[
        range_partition_id(sort_key)
    ]


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str, start: int = 0
) -> DataFrame:
    """Number the rows `start`, `start` + 1, ... in the given order."""
    keyed_df = with_sort_key(df, order, output_column)
    partition_offset = aggregate_preceding_ranges(
        keyed_df, output_column, count("*"), add
    )
    return keyed_df.withColumn(
        output_column, start + partition_offset + col(output_column) % (1 << _ROW_BITS)
    )


def with_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], output_column: str, after: int = 0
) -> DataFrame:
    """Prepend a gapless surrogate key starting at `after` + 1. Rows must be unique on `natural_key`.

    The ids depend only on the set of natural keys, so they are deterministic across reruns.
    """
    return with_row_number(df, natural_key, output_column, after + 1).select(
        output_column, *df.columns
    )
