"""Size-based broadcast hints for lookup joins."""

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from milepost.sources.storage import Location

MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast `rows` if its input files fit the broadcast threshold. The data must not be larger than those files.

    Broadcasting avoids shuffling the other side's hot keys. Above the threshold, a shuffle join is used,
    and adaptive query execution splits the skewed partitions.
    """
    return broadcast(rows) if is_small(rows) else rows


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` is backed by files whose total size is within the broadcast threshold."""
    files = rows.inputFiles()
    sizes = (
        Location(rows.sparkSession, unquote(file)).size_in_bytes() for file in files
    )
    return bool(files) and all(
        total <= MAX_BROADCAST_BYTES for total in accumulate(sizes)
    )
