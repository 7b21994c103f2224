"""Run vectorized Python kernels in Spark tasks. A kernel's only input is a size-bounded block of rows.

Using a kernel limits the session's Arrow batches to `BATCH_BYTES`, unless a limit is already configured.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from milepost.functions import ColumnOrName

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# The JVM and each Python worker retain buffers sized for their largest batch, and Spark allows 64 MB by default.
BATCH_BYTES = 1 << 19
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCK_BYTES = 1 << 18
# Fixed per-row overhead, so that a block of empty rows is also bounded.
ROW_BYTES = 64

Kernel = Callable[[pa.Array], pa.Array]


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split strings or lists into blocks of whole rows. A block may exceed `block_bytes` by less than its first row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    block_starts = np.flatnonzero(np.diff(end_offsets // block_bytes, prepend=-1))
    for start, stop in pairwise([*block_starts, len(values)]):
        yield values[start:stop]


def apply_kernel(
    kernel: Kernel,
    values: ColumnOrName,
    return_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply a kernel to a column as an Arrow UDF. Only that column is transferred out of the JVM."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_blocks(batch, block_bytes))

    _set_default_batch_bytes(SparkSession.active())
    # Kernels are pure. asNondeterministic() only stops Catalyst from re-evaluating the UDF per filter on its result.
    return arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()(values)


def apply_text_kernel(
    kernel: Kernel,
    text: ColumnOrName,
    return_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Call `apply_kernel` on a text column, first replacing invalid UTF-8 bytes with U+FFFD."""
    return apply_kernel(kernel, make_valid_utf8(text), return_type, block_bytes)


def count_keys(
    documents: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count occurrences (``n``) of each integer ``key``, pre-aggregating per block and task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_blocks(batch.column(0)):
                keys, counts = np.unique(extract_keys(texts), return_counts=True)
                yield pa.record_batch({"key": keys.astype(np.int64), "n": counts})

    _set_default_batch_bytes(documents.sparkSession)
    partial_counts = documents.select(make_valid_utf8("text").alias("text")).mapInArrow(
        run, "key bigint, n bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
