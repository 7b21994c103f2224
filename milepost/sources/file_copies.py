"""Byte-for-byte file copies, written and checksummed by Spark tasks.

Spark has no writer for arbitrary bytes, so each task streams its files through PyArrow. Source and target must be on
file systems that PyArrow can access from the executors: a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from milepost.errors import MissingInputError
from milepost.sources.raw_files import list_data_files
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location

_BLOCK_BYTES = 1 << 20


def copy_files(source: Location, target: Location) -> DataFrame:
    """Copy a file, or a folder's top-level files, into the target folder, overwriting only files with the same name.

    Returns each copy's ``name``, ``n_bytes`` and ``sha256`` as read back from the target. Each copy is written to a
    temporary file and renamed only after checksum verification, so failed tasks and interrupted runs are safe to retry.
    """
    files = list_data_files(source)
    if files.isEmpty():
        raise MissingInputError(f"There is no file in {source.path}")
    target_uri = target.uri

    def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))

    def read_blocks(fs: FileSystem, path: str) -> Iterator[bytes]:
        with fs.open_input_stream(path, compression=None) as stream:
            yield from iter(lambda: stream.read(_BLOCK_BYTES), b"")

    def refresh_crc_file(fs: FileSystem, folder: str, name: str) -> None:
        """Rewrite any ``.crc`` sidecar that Hadoop keeps on a mounted disk; stale checksums would fail reads of the new file."""
        if fs.get_file_info(f"{folder}/.{name}.crc").is_file:
            with fs.open_output_stream(f"{folder}/.{name}.crc") as stream:
                stream.write(b"crc\0" + _BLOCK_BYTES.to_bytes(4))
                stream.writelines(
                    zlib.crc32(block).to_bytes(4)
                    for block in read_blocks(fs, f"{folder}/{name}")
                )

    def copy_file(uri: str) -> dict:
        (source_fs, path), (target_fs, folder) = resolve_filesystem(
            uri
        ), resolve_filesystem(target_uri)
        name = path.rpartition("/")[2]
        source_hash = hashlib.sha256()
        target_hash = hashlib.sha256()
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        target_fs.create_dir(folder)
        with target_fs.open_output_stream(temp_path, compression=None) as stream:
            for block in read_blocks(source_fs, path):
                source_hash.update(block)
                stream.write(block)
        for block in read_blocks(target_fs, temp_path):
            target_hash.update(block)
        if target_hash.digest() != source_hash.digest():
            raise OSError(f"The copy of {uri} differs from it")
        target_fs.move(temp_path, f"{folder}/{name}")
        refresh_crc_file(target_fs, folder, name)
        return {
            "name": name,
            "n_bytes": target_fs.get_file_info(f"{folder}/{name}").size,
            "sha256": target_hash.hexdigest(),
        }

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [copy_file(uri) for uri in batch["file"].to_pylist()]
            )

    repartitioned_df = files.repartition(
        source.spark.sparkContext.defaultParallelism, "file"
    )
    return materialize(
        repartitioned_df.mapInArrow(
            copy_partition, "name string, n_bytes bigint, sha256 string"
        )
    )
