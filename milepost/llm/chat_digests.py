"""Conversation digests, computed by parsing the formatted text, for validation against the source data."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.llm.chat import extract_loss_text, parse_turns
from milepost.operators.frames import alias_columns


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Return one row of digests per ``conv_id`` in the output of `format_conversations`, across all its segments.

    ``turns_sha256`` hashes the role, newline, content and newline of all ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss mask, and ``formatted_chars`` is the formatted text length.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["content"], lit("\n"))

    parsed_cols = alias_columns(
        n_turns=size("turns").cast("bigint"),
        transcript=array_join(transform("turns", serialize_turn), ""),
        learned=extract_loss_text(),
        formatted_chars=length("text").cast("bigint"),
    )
    segments = formatted.withColumn("turns", parse_turns("text")).select(
        "conv_id", "segment", "is_whole", *parsed_cols
    )
    digest_cols = alias_columns(
        turns_sha256=sha2("transcript", 256),
        loss_chars=length("learned").cast("bigint"),
        loss_sha256=sha2("learned", 256),
    )
    unsplit_digests = segments.where("is_whole").select(
        "conv_id", "n_turns", *digest_cols, "formatted_chars"
    )
    schema = to_arrow_schema(unsplit_digests.schema)

    # Partial SHA-256 digests cannot be merged, so the segments of a long conversation are hashed sequentially.
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, group in groupby(rows, key=itemgetter("conv_id")):
            yield pa.record_batch(
                [[value] for value in (conv_id, *_hash_segments(group))], schema=schema
            )

    sorted_segments = (
        segments.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return unsplit_digests.union(
        sorted_segments.mapInArrow(hash_partition, unsplit_digests.schema)
    )


def _hash_segments(segments: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        turns_hash.update(segment["transcript"].encode())
        loss_hash.update(segment["learned"].encode())
        n_turns += segment["n_turns"]
        loss_chars += len(segment["learned"])
        formatted_chars += segment["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
