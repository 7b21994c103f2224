"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. If k of a window's
n shingles must match, any occurrence contains at least one of the first n - k + 1. Only these prefix tokens are
joined with the corpus. Each match implies a start position for the window. Length and position filters drop
candidates that do not fit in the document, and the rest are verified against the actual words.

The corpus is scanned twice and never shuffled. The benchmark can be any size: tasks hold only a bounded Bloom filter
of its tokens, and the join removes false positives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from milepost.llm.columns import document_key_columns, filter_by_key, let
from milepost.llm.kernels import apply_text_kernel, count_keys
from milepost.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    WordBatch,
    hash_shingles,
    split_words,
)
from milepost.operators.frames import alias_columns
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize, materialize_job

_WORDS_TYPE = pa.list_(pa.string())
_ITEM_TYPE = pa.struct({"words": _WORDS_TYPE, "tokens": pa.list_(pa.int64())})
_PROBE_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "position": pa.int32(),
        "context_start": pa.int32(),
        "context": _WORDS_TYPE,
    }
)
_PROBED_TEXT_TYPE = pa.struct({"n_words": pa.int64(), "probes": pa.list_(_PROBE_TYPE)})

# The Bloom filter allocates one 64-bit cell per token, capped at 16 MiB.
_MIN_FILTER_CELLS = 1 << 14
_MAX_FILTER_CELLS = 1 << 21
# Offsets of the 6-bit fields in a token. Each field selects one bit in the token's cell.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds that define benchmark contamination.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of equal length that has at least `containment_percent` of its shingles at the same offsets; 100 requires an
    exact match. A document is contaminated if matches cover at least one word and at least `hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self):
        if (
            not 0 < self.shingle_words <= self.window_words
            or not 0 < self.containment_percent <= 100
        ):
            raise ValueError(
                "Expected shingles of 1 word up to a whole window, and a containment of 1 to 100 percent"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Check every document for overlap with the benchmark rows (``item_id``, ``text``).

    Each output row has ``doc_id``, ``text_hash``, ``n_words``, ``occurrences`` (matched ranges of word positions),
    ``n_hit`` (number of words covered), ``item_ids`` (matched items, as sorted strings) and ``contaminated``.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    Texts are never truncated, and a null text has no words. Each row is evaluated on its own text, even if its id is
    null or duplicated. Items that share an id count as one, and an item with a null id can match but is not listed.
    Other columns are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """

    def build_result() -> DataFrame:
        windows = materialize(_build_benchmark_windows(benchmark, rule))
        prefixes = materialize(_build_prefix_index(windows, documents, rule))
        probe_kernel = partial(_probe_texts, _build_bloom_filter(prefixes), rule)
        probed = documents.select(
            *document_key_columns(),
            apply_text_kernel(probe_kernel, "text", _PROBED_TEXT_TYPE).alias("found"),
        )
        row_id = monotonically_increasing_id().alias("row_no")
        doc_probes = materialize(
            probed.select("doc_id", "text_hash", "found.*", row_id)
        )
        return _flag_contaminated(
            doc_probes,
            materialize(_find_occurrences(doc_probes, prefixes)),
            windows,
            rule,
        )

    return materialize_job(documents.sparkSession, build_result)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the uncontaminated rows, preserving duplicates and all columns."""
    contaminated = find_contamination(documents, benchmark, rule).filter("contaminated")
    return filter_by_key(
        documents,
        materialize(contaminated.select("doc_id", "text_hash").distinct()),
        "left_anti",
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Split each item into sliding windows of ``words`` and shingle ``tokens``. Duplicates share a ``window`` key."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        fingerprints, items = words.fingerprints(), []
        for start, stop in zip(words.firsts, words.firsts[1:]):
            tokens = hash_shingles(
                fingerprints[start:stop], min(stop - start, rule.shingle_words)
            )
            items.append((words.between(start, stop), tokens.view(np.int64)))
        return pa.array(items, _ITEM_TYPE)

    def slice_window(start: Column) -> Column:
        tokens = F.slice(
            "item.tokens", start, rule.window_words - rule.shingle_words + 1
        )
        return struct(
            *alias_columns(
                words=F.slice("item.words", start, rule.window_words), tokens=tokens
            )
        )

    items = benchmark.select(
        col("item_id").cast("string"),
        apply_text_kernel(tokenize, "text", _ITEM_TYPE).alias("item"),
    )
    starts = sequence(
        lit(1), greatest(lit(1), F.size("item.words") - rule.window_words + 1)
    )
    windows = items.filter(F.size("item.words") > 0).select(
        "item_id", inline(transform(starts, slice_window))
    )
    window_key = unhex(sha2(array_join("words", " "), 256))
    return windows.select(
        "*",
        *alias_columns(
            window=window_key, shingle_words=F.size("words") - F.size("tokens") + 1
        ),
    )


def _build_prefix_index(
    windows: DataFrame, documents: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return a row per distinct window and prefix ``token`` found in the corpus, with its ``offset`` in the window."""
    distinct_windows = materialize(windows.drop("item_id").distinct())
    tokens = distinct_windows.select(
        "window", "shingle_words", posexplode("tokens").alias("offset", "token")
    )
    bloom_filter = _build_bloom_filter(tokens)
    corpus_counts = count_keys(
        documents,
        lambda texts: bloom_filter.find(split_words(texts, ASCII_NON_ALPHANUMERIC))[0],
    )
    token_counts = materialize(corpus_counts.toDF("token", "n"))

    tokens_with_counts = tokens.join(
        broadcast_if_small(token_counts), "token", "left"
    ).fillna({"n": 0})
    by_frequency = sort_array(collect_list(struct("n", "token", "offset")))
    ranked = tokens_with_counts.groupBy("window").agg(by_frequency.alias("rarest"))
    ranked = ranked.withColumn(
        "needed", ceil(F.size("rarest") * rule.containment_percent / 100).cast("int")
    )
    prefix = F.slice("rarest", 1, F.size("rarest") - col("needed") + 1)
    prefixes = (
        ranked.select("window", "needed", inline(prefix)).filter("n > 0").drop("n")
    )
    return prefixes.join(distinct_windows.drop("tokens"), "window")


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter of shingle tokens, with the shingle sizes (in words) that it contains."""

    cells: np.ndarray
    sizes: list[int]

    def find(self, words: WordBatch) -> np.ndarray:
        """Return a 4 x n array for shingles that pass the filter: tokens, text indices, start positions and sizes."""
        fingerprints = words.fingerprints()
        matches = [np.empty((4, 0), np.int64)]
        for size in self.sizes:
            tokens = hash_shingles(fingerprints, size)
            starts = np.arange(len(tokens))
            cells = self.cells[tokens.view(np.int64) & (len(self.cells) - 1)]
            for shift in _BLOOM_BIT_SHIFTS:
                hits = np.flatnonzero(cells >> (tokens >> shift & 63) & 1)
                tokens = tokens[hits]
                starts = starts[hits]
                cells = cells[hits]
            text_indices = np.searchsorted(words.firsts, starts, side="right") - 1
            within_text = starts + size <= words.firsts[text_indices + 1]
            matches.append(
                np.stack(
                    [
                        tokens.view(np.int64),
                        text_indices,
                        starts,
                        np.full_like(starts, size),
                    ]
                )[:, within_text]
            )
        return np.concatenate(matches, axis=1)


def _build_bloom_filter(tokens: DataFrame) -> _BloomFilter:
    n_tokens, sizes = tokens.agg(count("*"), collect_set("shingle_words")).first()
    cells = np.zeros(
        min(max(1 << n_tokens.bit_length(), _MIN_FILTER_CELLS), _MAX_FILTER_CELLS),
        np.int64,
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    cell_masks = (
        tokens.groupBy(col("token").bitwiseAND(len(cells) - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return _BloomFilter(cells.view(np.uint64), sorted(sizes))


def _probe_texts(
    prefix_tokens: _BloomFilter, rule: ContaminationRule, texts: pa.Array
) -> pa.Array:
    """Find candidate prefix tokens in each text, with enough context to verify any window that contains them."""
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    offsets = words.firsts.tolist()
    probes = [[] for _ in texts]
    for token, text_idx, word_idx, size in prefix_tokens.find(words).T.tolist():
        radius = rule.window_words - size if size == rule.shingle_words else 0
        start = max(word_idx - radius, offsets[text_idx])
        stop = min(word_idx + size + radius, offsets[text_idx + 1])
        probes[text_idx].append(
            (
                token,
                word_idx - offsets[text_idx],
                start - offsets[text_idx],
                words.between(start, stop),
            )
        )
    return pa.array(list(zip(np.diff(offsets), probes)), _PROBED_TEXT_TYPE)


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified matches as ``row_no``, ``window`` and the half-open word range [``start``, ``end``)."""
    probes = doc_probes.select("row_no", "n_words", inline("probes"))
    window_size = F.size("words")
    start = col("position") - col("offset")
    shingle_size = col("shingle_words")
    in_bounds = (col("n_words") >= window_size) & start.between(
        0, col("n_words") - window_size
    )

    def meets_containment(candidate: Column) -> Column:
        positions = sequence(lit(1), window_size - shingle_size + 1)
        matching_positions = F.filter(
            positions,
            lambda pos: F.slice(candidate, pos, shingle_size)
            == F.slice("words", pos, shingle_size),
        )
        return F.size(matching_positions) >= col("needed")

    is_verified = when(
        in_bounds,
        let(
            F.slice("context", start - col("context_start") + 1, window_size),
            meets_containment,
        ),
    )
    matches = probes.join(broadcast_if_small(prefixes), "token").filter(is_verified)
    return matches.select(
        "row_no", "window", *alias_columns(start=start, end=start + window_size)
    )


def _flag_contaminated(
    doc_probes: DataFrame,
    occurrences: DataFrame,
    windows: DataFrame,
    rule: ContaminationRule,
) -> DataFrame:
    spans = occurrences.groupBy("row_no").agg(
        collect_set(struct("start", "end")).alias("occurrences")
    )
    item_matches = occurrences.join(
        broadcast_if_small(windows.select("window", "item_id")), "window"
    )
    items = item_matches.groupBy("row_no").agg(collect_set("item_id").alias("item_ids"))
    array_cols = {
        name: sort_array(coalesce(name, array()))
        for name in ("occurrences", "item_ids")
    }
    joined = (
        doc_probes.drop("probes")
        .join(spans, "row_no", "left")
        .join(items, "row_no", "left")
        .withColumns(array_cols)
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.hit_percent * col("n_words")
    )
    return (
        joined.drop("row_no")
        .withColumn("n_hit", _count_covered_positions("occurrences"))
        .withColumn("contaminated", is_contaminated)
    )


def _count_covered_positions(sorted_spans: str) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return struct(
            *alias_columns(
                total=acc["total"] + end - greatest(acc["end"], span["start"]), end=end
            )
        )

    return aggregate(
        sorted_spans,
        struct(*alias_columns(total=lit(0).cast("bigint"), end=lit(0))),
        merge_span,
    )["total"]
