"""Quality filtering with interpretable rules learned from labelled documents, using only built-in Spark functions.

Statistics are computed per row, so words are never shuffled. Two fixed base checks run first, and a decision list
classifies the documents that pass them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from milepost.llm.columns import let
from milepost.llm.decision_lists import DecisionList, learn_decision_list
from milepost.operators.frames import alias_columns
from milepost.sources.scratch import materialize, scratch_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

_SPACE = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3
_START_BITS = 31


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add `STATISTIC_COLUMNS`, computed over the full ``text`` with words split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals`` and
    ``n_non_letters`` count subsets of these. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.

    All statistics are 0 for null or empty text, and runtime is O(n log n) in the text length. All rows are preserved,
    including duplicates, and existing columns with the same names are replaced.
    """
    text = coalesce("text", lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{_SPACE}]"),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in STATISTIC_COLUMNS)
        )

    all_words = regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )
    statistics = zip_with(array(all_words), array(non_blank_lines), compute_statistics)
    return documents.drop(*STATISTIC_COLUMNS).select("*", inline(statistics))


def build_quality_features() -> dict[str, Column]:
    """Return the features available to rules, derived from the statistics. Ratios with a zero denominator are null."""
    return {
        "symbols_per_word": try_divide("n_symbols", "n_words"),
        "capital_share": try_divide("n_capitals", "word_chars"),
        "non_letter_share": try_divide("n_non_letters", "word_chars"),
        "repeat_word_share": try_divide("n_repeat_words", "n_words"),
        "dup_line_share": try_divide("n_dup_lines", "n_lines"),
        "chars_per_word": try_divide("word_chars", "n_words"),
        "words_per_line": try_divide("n_words", "n_lines"),
        "n_words": col("n_words"),
    }


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rejection rules from all labelled rows of `with_text_statistics` that pass the base checks.

    `labels` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Each document is labelled by majority vote; ties
    and null labels are ignored. No rules are learned if there are no labels.
    """
    votes = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("approval"))
        .filter("approval <> 0.5")
    )
    passing = statistics.select("doc_id", *STATISTIC_COLUMNS).filter(
        ~_fails_base_checks()
    )
    with scratch_scope(statistics.sparkSession):
        examples = passing.join(materialize(votes), "doc_id")
        return learn_decision_list(
            examples, build_quality_features(), col("approval") > 0.5
        )


def with_quality_flags(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the deciding learned ``rule``, replacing existing columns with these names.

    A document fails the base checks if it has fewer than `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` are repeated.
    """
    base_failed = _fails_base_checks()
    features = build_quality_features()
    is_kept = ~base_failed & rules.verdict(features)
    rule = when(~base_failed, rules.reason(features))
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "rule": rule}
    )


def _fails_base_checks() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as packed integers, with a hash in the high bits and the start index in the low bits.
    Only those with matching hashes are compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + step] for step in range(1, _WINDOW_WORDS)),
        ]

    def pack_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            *alias_columns(words=concat_ws(" ", *get_ngram(start)), start=start)
        )

    start_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    candidates = _filter_duplicates_by_key(
        transform(start_words, pack_ngram),
        key=lambda packed: shiftright(packed, _START_BITS),
    )
    starts = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), key=lambda ngram: ngram["words"]
    )["start"]
    covered = flatten(
        transform(
            starts,
            lambda start: array(*(start + step for step in range(_WINDOW_WORDS))),
        )
    )
    return size(array_distinct(covered))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent when sorted."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
