import math

from pyspark.sql.functions import col, lit, nullif

from milepost.llm.queries import token_length_histogram
from milepost.llm.tables import BYTE_BPE_FILE, resolve_tokenizer_path
from milepost.llm.token_counts import (
    SPLIT_PATTERN,
    corpus_totals,
    length_histogram,
    length_quantiles,
    load_byte_bpe,
    token_count,
    truncated_totals,
)
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.comparison import assert_same_rows


def compute_expected_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in set(lengths)
    ]


def test_sample_corpus_histogram_matches_brute_force(
    spark, sample_tables, sample_rows, tokenizer, many_tasks
):
    lengths = [len(tokenizer.encode_ordinary(text)) for _, text in sample_rows]
    assert_same_rows(
        token_length_histogram(spark, sample_tables).collect(),
        compute_expected_histogram(lengths),
    )


def test_histogram_includes_all_edge_case_rows(odd_documents, tokenizer):
    lengths = [len(tokenizer.encode_ordinary(text or "")) for _, text in EDGE_CASE_ROWS]
    assert_same_rows(
        length_histogram(odd_documents, token_count("text", tokenizer)).collect(),
        compute_expected_histogram(lengths),
    )


def test_derives_totals_quantiles_and_truncated_totals_from_histogram(spark):
    histogram_df = length_histogram(
        spark.range(100), nullif(col("id") * col("id") % 300, lit(0))
    )
    lengths = sorted(i * i % 300 for i in range(100))
    assert corpus_totals(histogram_df).collect() == [(100, sum(lengths), lengths[-1])]

    percents = [0, 1, 7, 50, 55, 99.5, 100]
    expected = [
        (percent / 100, lengths[max(math.ceil(percent) - 1, 0)]) for percent in percents
    ]
    assert (
        length_quantiles(
            histogram_df, [percent / 100 for percent in percents]
        ).collect()
        == expected
    )

    for limit, n_truncated, retained_tokens, dropped_tokens in truncated_totals(
        histogram_df, [0, 1, 100, 101, lengths[-1], 2**40]
    ).collect():
        assert n_truncated == sum(length > limit for length in lengths)
        assert (
            retained_tokens
            == sum(lengths) - dropped_tokens
            == sum(min(length, limit) for length in lengths)
        )


def test_empty_corpus_has_empty_histogram_zero_totals_and_null_quantiles(
    no_documents, tokenizer
):
    histogram_df = length_histogram(no_documents, token_count("text", tokenizer))
    assert histogram_df.collect() == []
    assert corpus_totals(histogram_df).collect() == [(0, 0, 0)]
    assert length_quantiles(histogram_df, [0.5]).collect() == [(0.5, None)]
    assert truncated_totals(histogram_df, [8]).collect() == [(8, 0, 0, 0)]


def test_long_whitespace_encoding_matches_standard_pattern_without_overflow(tokenizer):
    reference_tokenizer = load_byte_bpe(
        resolve_tokenizer_path(BYTE_BPE_FILE),
        SPLIT_PATTERN.replace(r"(?:\s{1024})*", ""),
    )
    for text in (
        "\n" * length + end
        for length in (1022, 1023, 1024, 1025, 1026, 2049)
        for end in ("", "x", " x")
    ):
        assert tokenizer.encode_ordinary(text) == reference_tokenizer.encode_ordinary(
            text
        )
    assert len(tokenizer.encode_ordinary(" " * 3_000_000 + "x")) == 3_000_000
