import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import lit, lpad, unhex

from milepost.llm.kernels import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    ROW_BYTES,
    apply_text_kernel,
    iter_blocks,
)
from milepost.llm.minhash import MinHash
from milepost.llm.words import ASCII_NON_ALPHANUMERIC, WHITESPACE, split_words
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("aA\x00é, \n", max_size=40) | st.text(max_size=20), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_with_one_unique_fingerprint_per_word(texts):
    patterns = {
        WHITESPACE: brute_force.NOT_WHITE_SPACE,
        ASCII_NON_ALPHANUMERIC: brute_force.ALPHANUMERIC,
    }
    for separators, pattern in patterns.items():
        words = split_words(pa.array(texts, pa.string()), separators)
        actual = [
            words.between(start, stop)
            for start, stop in zip(words.firsts, words.firsts[1:])
        ]
        assert actual == [
            [word.encode() for word in brute_force.tokenize(text, pattern)]
            for text in texts
        ]

        all_words = sum(actual, [])
        fingerprints = words.fingerprints().tolist()
        assert (
            len(set(all_words))
            == len(set(fingerprints))
            == len(set(zip(all_words, fingerprints, strict=True)))
        )


def test_iter_blocks_limits_bytes_and_rows_without_data_loss():
    texts = ["x" * 300] * 20 + ["y" * 5000] + [None] * 100
    blocks = [block.to_pylist() for block in iter_blocks(pa.array(texts), 1000)]
    assert sum(blocks, []) == texts
    assert (
        max(sum(len(text or "") + ROW_BYTES for text in block[1:]) for block in blocks)
        < 1000
    )


@pytest.mark.parametrize("chosen_bytes", [None, 20_000])
def test_batch_size_uses_session_config_or_default(spark, chosen_bytes):
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    if chosen_bytes:
        spark.conf.set(BATCH_BYTES_CONF_KEY, chosen_bytes)
    texts_df = spark.range(0, 3000, 1, 1).select(lpad("id", 1000, "x").alias("text"))
    batch_size_col = apply_text_kernel(
        lambda batch: pa.repeat(len(batch), len(batch)),
        "text",
        pa.int64(),
        block_bytes=1 << 30,
    )
    batch_sizes = [n for (n,) in texts_df.select(batch_size_col).collect()]
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    assert len(batch_sizes) == 3000 and 1000 * max(batch_sizes) == pytest.approx(
        chosen_bytes or BATCH_BYTES, rel=0.1
    )


def test_kernel_receives_invalid_utf8_as_replacement_characters(spark):
    invalid_utf8_col = unhex(lit("61ff62")).cast("string")
    result_df = spark.range(1).select(
        apply_text_kernel(lambda texts: texts, invalid_utf8_col, pa.string())
    )
    assert result_df.first()[0] == "a\N{REPLACEMENT CHARACTER}b"


def test_pickled_kernel_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b'])).field(0)[0])"
    pickled_kernel = cloudpickle.dumps(MinHash().sketch)
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], input=pickled_kernel, cwd=tmp_path
        )
        == b"1\n"
    )
