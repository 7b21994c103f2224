"""A plain Parquet table with crash-safe writes that never lose or duplicate rows.

Spark's appends and partition overwrites are not atomic, so each change is staged once, next to the table and in its
final layout, and recorded in a small journal file. It is then published using only renames: superseded files move to
an archive, which this module never cleans up, and the staged files replace them. After a crash, readers see the
recorded change as committed, and the next writer finishes publishing it. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, xxhash64
from pyspark.sql.types import StructType

from milepost.errors import MissingInputError
from milepost.operators.frames import null_safe_join
from milepost.schemas import struct_of
from milepost.session import run_concurrently
from milepost.sources.lookups import broadcast_if_small, is_small
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location, move_all

MAX_ROWS_PER_FILE = 1_000_000
# Maximum number of keys to push down to the Parquet reader, which then skips files that cannot contain them.
MAX_PUSHDOWN_KEYS = 256

_FILE_NO = "_file_no"
_FILE_URI = "_metadata.file_path"


@dataclass(frozen=True)
class _StagedChange:
    """Journal entry for staged rows and the files or partition folders they supersede, as table-relative paths."""

    change_id: str
    staged: str
    superseded: list[str]


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``<root>/<name>``. With `cluster_by`, each write is range-partitioned on that column.

    Write methods that accept a `change_id` skip the change if that id has already been applied,
    which makes replayed micro-batches and job reruns idempotent.
    """

    root: Location
    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    max_rows_per_file: int = MAX_ROWS_PER_FILE
    cluster_by: str | None = None

    @property
    def folder(self) -> Location:
        return self.root / self.name

    def exists(self) -> bool:
        """Return whether the table is usable. A partially written or outdated table counts as missing."""
        is_written = (self.folder / "_SUCCESS").exists() or self._pending_file.exists()
        return is_written and not (self.folder / "_OUTDATED").exists()

    def require(self) -> None:
        if not self.exists():
            raise MissingInputError(
                f"Table {self.name} is missing, incomplete or outdated at {self.folder.path}"
            )

    def mark_outdated(self) -> None:
        """Mark the table, if present, as outdated so that reads fail until it is overwritten."""
        if self.folder.exists():
            (self.folder / "_OUTDATED").touch()

    def create_if_missing(self) -> Table:
        """Create an empty table if its folder does not exist."""
        if not self.folder.exists():
            (self.folder / "_SUCCESS").touch()
        return self

    def is_blank(self) -> bool:
        """Return whether the table has no data files yet, using a file listing rather than a Spark job."""
        return not self._pending_file.exists() and not self.folder.children()

    def read(self) -> DataFrame:
        """Read the table with its declared schema, treating any pending change as committed."""
        self.require()
        change = self._pending()
        if change is None:
            return self._scan(self.folder)
        stale_paths = [
            path
            for path in change.superseded
            if not (self._archive(change) / path).exists()
        ]
        is_stale = self._file_path().isin(stale_paths) | self._partition_label().isin(
            stale_paths
        )
        return (
            self._scan(self.folder)
            .filter(~is_stale)
            .unionByName(self._scan(self._staged(change)))
        )

    def read_for_lookup(self) -> DataFrame:
        """Read the table as the lookup side of a join: broadcast if its files are small, otherwise shuffled."""
        return broadcast_if_small(self.read())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted partition labels of `df`. Only one label per partition folder is collected."""
        return sorted(
            label
            for (label,) in df.select(self._partition_label()).distinct().collect()
        )

    def read_partitions(self, labels: list[str]) -> DataFrame:
        """Read the partitions with the given labels, pruning all others."""
        return self.read().filter(self._partition_label().isin(labels))

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns. The result is valid until the table changes.

        The keys should be distinct and materialized, since they are read more than once. Partitions are pruned if the
        keys include the partition columns, and files are skipped if the keys hold only a few `cluster_by` values.
        """
        self.recover()
        if self.is_blank():
            return self.read()
        has_partition_columns = self.partition_by and set(self.partition_by) <= set(
            keys_df.columns
        )
        existing_df = (
            self.read_partitions(self.partitions_of(keys_df))
            if has_partition_columns
            else self.read()
        )
        if self.cluster_by in keys_df.columns:
            values = [
                value
                for (value,) in keys_df.select(self.cluster_by).take(
                    MAX_PUSHDOWN_KEYS + 1
                )
            ]
            if len(values) <= MAX_PUSHDOWN_KEYS and None not in values:
                existing_df = existing_df.filter(col(self.cluster_by).isin(values))
        return null_safe_join(
            existing_df, broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )

    def files_with(self, keys_df: DataFrame) -> dict[str, str]:
        """Return the files containing rows matched by `find`, as a mapping from table-relative path to URI."""
        self.recover()
        if self.is_blank():
            return {}
        return dict(
            self.find(keys_df).select(self._file_path(), _FILE_URI).distinct().collect()
        )

    def without_stored(
        self,
        df: DataFrame,
        key: str,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the deduplicated rows whose key is not in the table yet. `key_filter` may drop more, by key only.

        Rows with the same key must be exact duplicates. They then share a partition, so no other partition is read.
        Keys are checked first, so that partitions with no new keys are filtered out before full rows are shuffled.
        """
        if self.is_blank():
            return key_filter(df).distinct()
        keys_df = materialize(df.select(key, *self.partition_by).distinct())
        new_keys_df = materialize(
            key_filter(keys_df).join(
                self.find(keys_df).select(key).distinct(), key, "left_anti"
            )
        )
        has_new_keys = self._partition_label().isin(self.partitions_of(new_keys_df))
        excluded_df = materialize(
            keys_df.filter(has_new_keys)
            .select(key)
            .join(broadcast_if_small(new_keys_df), key, "left_anti")
        )
        return (
            df.filter(has_new_keys)
            .distinct()
            .join(broadcast_if_small(excluded_df), key, "left_anti")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Rebuild the table from `df`, which must not read from it. A crash leaves the table marked incomplete."""
        if change := self._pending():
            self._close(change)
        self._writer(self._laid_out(df)).parquet(self.folder.path)

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append rows atomically."""
        if not self.has_applied(change_id):
            self._change(self._laid_out(df), [], change_id)

    def append_after(self, step: Callable[[], None], df: DataFrame) -> None:
        """Stage `df` concurrently with `step` and commit once it succeeds. `step` does not see the staged rows."""
        self.recover()
        with self._staging([], None) as staging_dir:
            run_concurrently(
                self.root.spark,
                step,
                lambda: self._writer(self._laid_out(df)).parquet(staging_dir.path),
            )

    def replace(
        self,
        df: DataFrame,
        partitions: list[str] | None = None,
        change_id: str | None = None,
        file_no: Column | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`, which may read from the table.

        Rows in a partition with the same `file_no` are written by one task; by default Spark splits them by size.
        """
        if self.has_applied(change_id):
            return
        if partitions is None:
            partitions = (
                self.partitions_of(self.read())
                if self.partition_by
                else self.folder.children()
            )
        self._change(
            self._laid_out(df, file_no),
            [p for p in partitions if (self.folder / p).exists()],
            change_id,
        )

    def merge(
        self,
        df: DataFrame,
        retire: DataFrame,
        change_id: str | None = None,
        files: dict[str, str] | None = None,
    ) -> None:
        """Insert `df` and delete the existing rows that `find` matches for the keys in `retire`.

        Only files containing a deleted row are rewritten. Pass `files` to reuse an earlier `files_with` result.
        """
        if self.has_applied(change_id):
            return
        files = self.files_with(retire) if files is None else files
        if files:
            existing_df = self.read().filter(col(_FILE_URI).isin(*files.values()))
            if not is_small(retire):
                # Many keys may match no existing row. If the rest can be broadcast, the retained rows avoid a shuffle.
                matched_df = null_safe_join(
                    existing_df.select(*retire.columns),
                    retire,
                    retire.columns,
                    "left_semi",
                )
                retire = materialize(matched_df.distinct())
            retained_df = null_safe_join(
                existing_df, broadcast_if_small(retire), retire.columns, "left_anti"
            )
            df = retained_df.unionByName(df.select(*self.schema.names))
        self._change(self._laid_out(df), sorted(files), change_id)

    def has_applied(self, change_id: str | None) -> bool:
        """Recover any interrupted change, then return whether `change_id` has been applied."""
        self.recover()
        return change_id is not None and self._applied_file(change_id).exists()

    def recover(self) -> None:
        """Finish publishing a change interrupted by a crash. Call this before any read-modify-write."""
        if change := self._pending():
            self._publish(change)

    def _change(
        self, df: DataFrame, superseded: list[str], change_id: str | None
    ) -> None:
        with self._staging(superseded, change_id) as staging_dir:
            self._writer(df).parquet(staging_dir.path)

    @contextmanager
    def _staging(
        self, superseded: list[str], change_id: str | None
    ) -> Iterator[Location]:
        """Yield a staging location, then record and publish the change if the block succeeds."""
        with self._journal.folder_until_done("staged", keep_on_failure=True) as folder:
            change = _StagedChange(
                change_id or uuid.uuid4().hex, folder.name, superseded
            )
            yield self._staged(change)
            self._pending_file.write_text(json.dumps(asdict(change)))
            self._publish(change)

    def _publish(self, change: _StagedChange) -> None:
        """Apply a recorded change to the table's folder. Every step is idempotent."""
        move_all(
            (self.folder / path, self._archive(change) / path)
            for path in change.superseded
        )
        self._staged(change).move_content_into(self.folder)
        self._close(change)

    def _laid_out(self, df: DataFrame, file_no: Column | None = None) -> DataFrame:
        """Repartition rows into their output file layout. Spark splits skewed partitions and coalesces small ones."""
        if file_no is not None:
            return (
                df.withColumn(_FILE_NO, file_no)
                .repartition(*self.partition_by, _FILE_NO)
                .to(self.schema)
            )
        df = df.to(self.schema)
        if self.cluster_by:
            sort_keys = [*self.partition_by, self.cluster_by]
            # The hash acts as a salt, so a skewed value can be split across ranges.
            return df.repartitionByRange(
                *sort_keys, xxhash64(*self.schema.names)
            ).sortWithinPartitions(*sort_keys)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.mode("overwrite")
            .partitionBy(*self.partition_by)
            .option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", self.max_rows_per_file)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        )

    def _scan(self, folder: Location) -> DataFrame:
        return (
            folder.spark.read.schema(self.schema)
            .parquet(folder.path)
            .select(*self.schema.names)
        )

    def _folder_names(self) -> list[Column]:
        values = {name: col(name).cast("string") for name in self.partition_by}
        default_partition = lit("__HIVE_DEFAULT_PARTITION__")
        return [
            concat(lit(f"{name}="), coalesce(value, default_partition))
            for name, value in values.items()
        ]

    def _partition_label(self) -> Column:
        """A row's folder, such as ``year=2019/month=2``. Partition columns are numbers or dates."""
        return concat_ws("/", *self._folder_names())

    def _file_path(self) -> Column:
        """Return the table-relative path of the file a row was read from."""
        return concat_ws("/", *self._folder_names(), "_metadata.file_name")

    @property
    def _journal(self) -> Location:
        return self.root / "_changes" / self.name

    @property
    def _pending_file(self) -> Location:
        return self._journal / "pending.json"

    def _applied_file(self, change_id: str) -> Location:
        return self._journal / "applied" / f"{change_id}.json"

    def _staged(self, change: _StagedChange) -> Location:
        return self._journal / change.staged / "rows"

    def _archive(self, change: _StagedChange) -> Location:
        return self._journal / "superseded" / change.change_id

    def _pending(self) -> _StagedChange | None:
        pending_file = self._pending_file
        return (
            _StagedChange(**json.loads(pending_file.read_text()))
            if pending_file.exists()
            else None
        )

    def _close(self, change: _StagedChange) -> None:
        self._pending_file.move_to(self._applied_file(change.change_id))


def save_table(df: DataFrame, root: Location, name: str) -> Table:
    """Overwrite the unpartitioned table ``<root>/<name>`` with `df`."""
    table = Table(
        root, name, struct_of(**{field.name: field.dataType for field in df.schema})
    )
    table.overwrite(df)
    return table
