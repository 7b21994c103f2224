"""Contiguous, size-balanced sharding based on a global prefix sum of row sizes.

Rows are range-partitioned and sorted, and each task computes a running total for its partition. Per-partition totals
convert these to global byte offsets, which are split into equal intervals. The rows are shuffled only once.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    split,
    struct,
    zeroifnull,
)

from milepost.functions import ColumnOrName
from milepost.operators.frames import alias_columns
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location

RECORD_HEADER_BYTES = 8

# monotonically_increasing_id stores the row number within each partition in the lower 33 bits.
_ROWS_PER_RANGE = 1 << 33


def record_size(text: ColumnOrName) -> Column:
    """Return the byte size of a length-prefixed record (header plus UTF-8 text). Null text counts only the header."""
    return zeroifnull(octet_length(text)).cast("bigint") + RECORD_HEADER_BYTES


def with_shards(
    rows: DataFrame, n_shards: int, size: Column, order: Sequence[str]
) -> DataFrame:
    """Add each row's ``size``, its 0-based ``shard``, and its 0-based ``slot`` and ``byte_offset`` within the shard.

    Rows are sorted by `order`, ascending with nulls first. Each row is assigned to the shard containing its midpoint,
    so a shard deviates from the target size by at most the largest row. Rows larger than the target size may leave
    some shards empty.

    Null and negative sizes count as 0; if all sizes are 0, every row goes to shard 0. Ties are broken by size and then
    arbitrarily, and duplicate rows each get a slot. Existing columns with the same names are replaced. Empty input
    returns no rows.
    """
    if n_shards < 1:
        raise ValueError("Expected at least one shard")
    ranges = _materialize_sorted_ranges(rows, size, order)
    totals = {
        range_id: sums
        for range_id, *sums in ranges.groupBy("range")
        .agg(F.sum("size"), count("*"))
        .collect()
    }
    sizes, counts = zip(
        *(
            totals.get(range_id, (0, 0))
            for range_id in range(max(totals, default=0) + 1)
        )
    )

    offset = (
        _bigint_array_literal(accumulate(sizes, initial=0))[col("range")]
        + col("running_size")
        - col("size")
    )
    position = _bigint_array_literal(accumulate(counts, initial=0))[col("range")] + col(
        "row_in_range"
    )
    # Double the midpoint to keep it an integer. Use a decimal, since multiplying by `n_shards` can overflow a bigint.
    scaled_midpoint = (2 * col("offset") + col("size")).cast(
        "decimal(20, 0)"
    ) * n_shards
    shard = least(
        call_function("div", scaled_midpoint, lit(2 * max(sum(sizes), 1))),
        lit(n_shards - 1),
    )
    sharded = ranges.withColumns({"offset": offset, "position": position}).withColumn(
        "shard", shard.cast("int")
    )

    # One row per shard, so the broadcast is bounded by `n_shards`.
    shard_starts = sharded.groupBy("shard").agg(
        *alias_columns(first_offset=F.min("offset"), first_position=F.min("position"))
    )
    shard_columns = {
        "size": col("size"),
        "shard": col("shard"),
        "slot": col("position") - col("first_position"),
        "byte_offset": col("offset") - col("first_offset"),
    }
    row = col("row")
    for name, value in shard_columns.items():
        row = row.withField(name, value)
    return (
        sharded.join(broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, target: Location) -> DataFrame:
    """Write the output of `with_shards` to a new directory, partitioned by shard, and return per-shard totals.

    The rows are already ordered, so no shuffle is needed. A shard may span several files, each sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        target.path
    )
    return sharded.groupBy("shard").agg(
        *alias_columns(n_rows=count("*"), n_bytes=F.sum("size"))
    )


def _materialize_sorted_ranges(
    rows: DataFrame, size: Column, order: Sequence[str]
) -> DataFrame:
    """Range-partition, sort and number the rows, then materialize them so executor loss cannot change the ranges."""
    keys = [col(name).alias(f"key_{i}") for i, name in enumerate(order)]
    # Use the input partition id as the last sort key to spread skewed keys over several ranges.
    tie_breakers = alias_columns(
        size=greatest(size.cast("bigint"), lit(0)), origin=spark_partition_id()
    )
    keyed = rows.select(struct("*").alias("row"), *keys, *tie_breakers)
    ranges = keyed.repartitionByRange(*keyed.columns[1:]).sortWithinPartitions(
        *keyed.columns[1:]
    )
    position_columns = alias_columns(
        range=spark_partition_id(),
        row_in_range=monotonically_increasing_id() % _ROWS_PER_RANGE,
        running_size=_partition_running_total("size"),
    )
    return materialize(ranges.select("row", "size", *position_columns))


def _partition_running_total(column: str) -> Column:
    """Return the running total within each partition. A window function would require a second shuffle."""

    def running_total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for values in batches:
            yield pc.cumulative_sum(values, start=total)
            total += pc.sum(values, min_count=0).as_py()

    return arrow_udf(running_total, "bigint").asNondeterministic()(column)


def _bigint_array_literal(values: Iterator[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
