"""Exact corpus token statistics, derived from a single histogram of document lengths.

The corpus is tokenized once, and each task shuffles only one count per length. A corpus of N tokens has fewer than
sqrt(2 N) + 1 distinct lengths, so all downstream queries run on a small table.
"""

import base64
from collections.abc import Sequence
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    zeroifnull,
)

from milepost.functions import ColumnOrName
from milepost.llm.kernels import apply_kernel, apply_text_kernel
from milepost.operators.frames import alias_columns
from milepost.operators.running import with_running_aggregate
from milepost.sources.scratch import materialize, materialize_job

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Matching whitespace in 1024-character chunks gives the same
# splits and prevents a regex stack overflow on runs of millions of characters.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1024})*\s+(?!\S)|\s+"""

_LENGTHS_PER_BUCKET = 64


def load_byte_bpe(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Load a tokenizer from a ``.tiktoken`` ranks file. Special token strings are treated as ordinary text."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(text: ColumnOrName, tokenizer: tiktoken.Encoding) -> Column:
    """Count the tokens in a text without truncation. Null or empty text returns 0."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(tokenizer.encode_ordinary(text or "")) for text in texts.to_pylist()],
            pa.int64(),
        )

    return apply_text_kernel(count_tokens, text, pa.int64())


def summed_token_count(texts: ColumnOrName, tokenizer: tiktoken.Encoding) -> Column:
    """Return the total token count of an array of texts, encoding each text separately."""

    def count_tokens(batch: pa.Array) -> pa.Array:
        totals = (
            sum(
                len(tokenizer.encode_ordinary(text or "")) for text in row.as_py() or []
            )
            for row in batch
        )
        return pa.array(totals, pa.int64())

    return apply_kernel(count_tokens, transform(texts, make_valid_utf8), pa.int64())


def length_histogram(documents: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct value (``n_tokens``) of `length`, such as a `token_count` or an id array's size.

    ``n_documents`` counts the documents of that length. ``documents_from`` and ``tokens_from`` are suffix sums over
    documents at least that long, and ``total_documents`` and ``total_tokens`` are corpus totals. ``share_up_to`` is the
    cumulative fraction of documents, and ``truncated_tokens`` is the token total after truncating to that length.

    All rows are counted, including duplicates, and a null length counts as 0. Columns not referenced by `length` are
    ignored, and empty input returns no rows.
    """

    def build_histogram() -> DataFrame:
        lengths = documents.select(zeroifnull(length).cast("bigint").alias("n_tokens"))
        aggregates = alias_columns(n_documents=count("*"), tokens=F.sum("n_tokens"))
        counts = materialize(lengths.groupBy("n_tokens").agg(*aggregates))
        totals = counts.agg(
            *alias_columns(
                total_documents=F.sum("n_documents"), total_tokens=F.sum("tokens")
            )
        ).first()

        negated_length = -col("n_tokens")
        sums = counts.select(
            "*",
            *alias_columns(
                shortness=negated_length,
                slab=floor(negated_length / _LENGTHS_PER_BUCKET),
            ),
        )
        for name, value in (
            ("documents_from", "n_documents"),
            ("tokens_from", "tokens"),
        ):
            sums = with_running_aggregate(
                sums, name, F.sum, value, keys=[], slab="slab", order=["shortness"]
            )
        total_columns = (
            lit(total).cast("bigint").alias(name)
            for name, total in totals.asDict().items()
        )
        sums = sums.select(
            "n_tokens", "n_documents", "documents_from", "tokens_from", *total_columns
        )
        share = _cumulative_document_count() / col("total_documents")
        return sums.select(
            "*",
            *alias_columns(
                share_up_to=share,
                truncated_tokens=_tokens_after_truncation(col("n_tokens")),
            ),
        )

    return materialize_job(documents.sparkSession, build_histogram)


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with ``n_documents``, ``n_tokens`` and the ``longest`` length; all are 0 for an empty corpus."""
    sources = {
        "n_documents": "documents_from",
        "n_tokens": "tokens_from",
        "longest": "n_tokens",
    }
    return histogram.agg(
        *(zeroifnull(F.max(source)).alias(name) for name, source in sources.items())
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile (``n_tokens``) for each probability (``share``); null for an empty corpus."""

    def compute_quantile(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(1_000_000)
        is_reached = (
            _cumulative_document_count() * fraction.denominator
            >= col("total_documents") * fraction.numerator
        )
        return struct(
            *alias_columns(
                share=lit(float(probability)),
                n_tokens=F.min(when(is_reached, col("n_tokens"))),
            )
        )

    return histogram.agg(
        array(*map(compute_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals (``documents_cut``, ``tokens_left``, ``tokens_lost``) for each ``context_limit``."""

    def compute_totals(limit: int) -> Column:
        # Suffix sums decrease with length, so max() selects the value from the first row above the limit.
        n_truncated, long_doc_tokens = (
            zeroifnull(F.max(when(col("n_tokens") > limit, col(name))))
            for name in ("documents_from", "tokens_from")
        )
        tokens_lost = long_doc_tokens - n_truncated * limit
        tokens_left = zeroifnull(F.max("tokens_from")) - tokens_lost
        context_limit = lit(limit).cast("bigint")
        return struct(
            *alias_columns(
                context_limit=context_limit,
                documents_cut=n_truncated,
                tokens_left=tokens_left,
                tokens_lost=tokens_lost,
            )
        )

    return histogram.agg(array(*map(compute_totals, limits)).alias("answers")).select(
        inline("answers")
    )


def _cumulative_document_count() -> Column:
    return col("total_documents") - col("documents_from") + col("n_documents")


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_from") + limit * col("documents_from")
