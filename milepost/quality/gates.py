"""Data quality gates that fail a run before an empty table or an incomplete upload reaches analysts."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, inline, lit, struct

from milepost.errors import MissingInputError, QualityError
from milepost.operators.frames import alias_columns, union_all
from milepost.sources.raw_files import count_data_files
from milepost.sources.storage import Location

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def read_parquet_or_empty(table_dir: Location) -> DataFrame:
    """Read a Parquet directory, inferring its schema and partitions. Return an empty DataFrame if it has no files."""
    if not table_dir.exists():
        raise MissingInputError(f"There is no table at {table_dir.path}")
    return (
        table_dir.spark.read.parquet(table_dir.path)
        if table_dir.children()
        else table_dir.spark.range(0).select()
    )


def describe_table(name: str, rows: DataFrame) -> str:
    """Format a table's schema and first few rows for logging."""
    return "\n".join(
        [
            f"Table {name}",
            rows.schema.treeString().rstrip(),
            *map(str, rows.take(PREVIEW_ROWS)),
        ]
    )


def require_rows(name: str, rows: DataFrame, minimum: int = 1) -> int:
    """Return a table's row count, raising `QualityError` if it is below the minimum."""
    _log_table(name, rows)
    n_rows = rows.count()
    if n_rows < minimum:
        raise QualityError(
            f"Table {name} has {n_rows} rows but needs at least {minimum}"
        )
    return n_rows


def row_count_report(
    tables: Mapping[str, DataFrame], thresholds: Sequence[int]
) -> DataFrame:
    """Check row counts against each minimum threshold without raising. Returns one row per table and threshold."""
    for name, df in tables.items():
        _log_table(name, df)
    counts = union_all(
        df.agg(*alias_columns(table_name=lit(name), n_rows=F.count("*")))
        for name, df in tables.items()
    )
    min_rows = explode(lit(list(thresholds)).cast("array<bigint>")).alias("min_rows")
    return counts.select("table_name", min_rows, "n_rows").withColumn(
        "passed", col("n_rows") >= col("min_rows")
    )


def require_file_count(root: Location, prefix: str, expected_files: int) -> int:
    """Count the files under `root` whose relative path starts with `prefix`, raising `QualityError` on a mismatch.

    As in an object store, the prefix is a literal string: ``accidents`` also matches ``accidents_old/``.
    """
    escaped_prefix = re.sub(r"([*?\[\]{}\\])", r"\\\1", prefix)
    n_files = count_data_files(root / f"{escaped_prefix}*")
    if n_files != expected_files:
        raise QualityError(
            f"Prefix {prefix} of {root.path} has {n_files} files but should have {expected_files}"
        )
    return n_files


def file_count_report(
    files: DataFrame, expected_counts: Mapping[str, int]
) -> DataFrame:
    """Check a file listing with a ``file_name`` column against each prefix's expected count without raising.

    ``n_outside`` counts matches outside the prefix's own directory, the usual cause of a higher count than expected.
    """
    file_name = col("file_name")
    checks = (
        struct(
            lit(prefix).alias("prefix"),
            lit(count).cast("bigint").alias("expected_files"),
            count_if(file_name.startswith(prefix)).alias("n_files"),
            count_if(
                file_name.startswith(prefix) & ~file_name.startswith(f"{prefix}/")
            ).alias("n_outside"),
        )
        for prefix, count in expected_counts.items()
    )
    report = (
        files.select("file_name")
        .distinct()
        .agg(array(*checks).alias("checks"))
        .select(inline("checks"))
    )
    return report.withColumn("passed", col("n_files") == col("expected_files"))


def _log_table(name: str, rows: DataFrame) -> None:
    """Log the table description at a level high enough to be emitted, since it is part of the gate's output."""
    log.log(max(logging.INFO, log.getEffectiveLevel()), describe_table(name, rows))
