"""Metadata operations through the Hadoop FileSystem API, supporting any storage that Spark can read.

This module handles only folders, paths and small marker files, never row data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from milepost.errors import MissingInputError

_MAX_CONCURRENT_RENAMES = 16


@dataclass(frozen=True)
class Location:
    """A file or folder on storage accessible to the whole cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path.rstrip('/')}/{name}")
        # A child is on the same file system, so reuse the cached client to save several JVM calls.
        if "_store" in vars(self):
            vars(child)["_store"] = self._store
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._store.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._store.exists(self._hadoop_path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        matches = self._store.globStatus(self._hadoop_path)
        return matches is not None and len(matches) > 0

    def require(self) -> Location:
        """Return this location, or raise `MissingInputError` if nothing matches it."""
        if not self.has_matches():
            raise MissingInputError(f"No file matches {self.path}")
        return self

    def size_in_bytes(self) -> int:
        return self._store.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """List the names in this folder, excluding those Spark treats as hidden, such as marker and checksum files."""
        names = (
            status.getPath().getName()
            for status in self._store.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def touch(self) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._store.create(self._hadoop_path, True).close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._store.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._store.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._store.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._store.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_content_into(self, target: Location) -> None:
        """Move this folder's files into `target`, merging subfolders with the same name."""
        move_all(self._moves_into(target))

    def _moves_into(self, target: Location) -> Iterator[tuple[Location, Location]]:
        for name in self.children():
            source, destination = self / name, target / name
            if self._store.isDirectory(destination._hadoop_path):
                yield from source._moves_into(destination)
            else:
                yield source, destination

    def folder_until_exit(self, prefix: str) -> Location:
        """Create a temporary subfolder that is deleted on application exit."""
        folder = self.new_folder(prefix)
        self._store.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def folder_until_done(
        self, prefix: str, keep_on_failure: bool = False
    ) -> Iterator[Location]:
        """Yield a temporary subfolder that is deleted when the block ends, unless it fails and `keep_on_failure` is set."""
        folder = self.new_folder(prefix)
        skip_cleanup = keep_on_failure
        try:
            yield folder
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._store.delete(folder._hadoop_path, True)

    def new_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._store.mkdirs(folder._hadoop_path)
        return folder


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename sources to their targets concurrently. Existing targets are skipped as already moved by an earlier attempt."""

    def move_if_absent(source: Location, target: Location) -> None:
        if not target.exists():
            source.move_to(target)

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for future in [pool.submit(move_if_absent, *pair) for pair in moves]:
            future.result()
