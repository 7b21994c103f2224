"""Select the first or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from milepost.functions import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by `order` (ascending, nulls first). Null keys compare equal.

    Unlike ``dropDuplicates``, this controls which row is kept. It runs as an aggregation, so each task
    shuffles only one row per key regardless of how many it reads.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order)).alias("_first")
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number as ``place``.

    Spark also applies a ``row_number`` limit in each task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles only `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
