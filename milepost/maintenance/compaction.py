"""Compact the small files produced by repeated appends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor

from milepost.operators.frames import alias_columns
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.table import Table


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file path (``file``) and row index (``row_in_file``) to rows read from a table."""
    return df.select(
        "*",
        *alias_columns(
            file=col("_metadata.file_path"), row_in_file=col("_metadata.row_index")
        )
    )


def compact(table: Table) -> list[str]:
    """Compact each partition into the fewest files allowed by `max_rows_per_file`; return the rewritten partitions.

    Cumulative row counts of the existing files give each row an offset in its partition, and so a target file,
    without sorting. The files of a large partition are therefore written in parallel, and all but one are full.
    """
    table.recover()
    partition_cols = table.partition_by
    max_rows = table.max_rows_per_file
    with scratch_scope(table.root.spark):
        file_stats = materialize(
            with_file_metadata(table.read())
            .groupBy(*partition_cols, "file")
            .agg(count("*").alias("n"))
        )
        needs_compaction = (count("*") != ceil(F.sum("n") / max_rows)) | (
            F.max("n") > max_rows
        )
        partitions = table.partitions_of(
            file_stats.groupBy(*partition_cols)
            .agg(needs_compaction.alias("untidy"))
            .filter("untidy")
        )
        if partitions:
            row_offset = F.sum("n").over(
                Window.partitionBy(*partition_cols).orderBy("file")
            ) - col("n")
            offsets = broadcast_if_small(
                file_stats.select("file", row_offset.alias("rows_before"))
            )
            file_no = floor((col("rows_before") + col("row_in_file")) / max_rows)
            table.replace(
                with_file_metadata(table.read_partitions(partitions)).join(
                    offsets, "file"
                ),
                partitions,
                file_no=file_no,
            )
    return partitions
