"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, sha2, transform, xxhash64

from milepost.sources.lookups import broadcast_if_small


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Catalyst would otherwise recompute it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def list_sha256(items: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the comma-joined strings."""
    return sha2(array_join(items, ","), 256)


def document_key_columns() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes documents with null or duplicate ids."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with a materialized table of `document_key_columns` values.

    A small key table is broadcast to avoid shuffling the text.
    """
    lookup = broadcast_if_small(keys)
    hash_matches = xxhash64(documents["text"]) == lookup["text_hash"]
    return documents.join(
        lookup, documents["doc_id"].eqNullSafe(lookup["doc_id"]) & hash_matches, how
    )
