import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import near_duplicates
from milepost.llm.minhash import MinHash
from milepost.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from milepost.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support.comparison import assert_same_rows


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def generate_edge_case_rows() -> list[tuple[int, str]]:
    """Generate a duplicate cluster with near-threshold variants, an edit chain, a shared passage and borderline pairs."""
    rng = random.Random(1)
    original = generate_words(0, 120)
    passage = generate_words(1, 60)
    texts = [original] * 40 + [
        replace_random_words(original, rng.randint(1, 6), rng) for _ in range(160)
    ]
    texts += [passage + generate_words(100 + i, rng.randint(4, 30)) for i in range(80)]
    texts.append(generate_words(2, 100))
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 2, rng))
    for i in range(40):
        words = generate_words(1000 + i, 104)
        texts += [words, words[: 79 - i % 2]]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_sample_corpus_groups_match_brute_force(spark, sample_tables, sample_rows):
    result_df = near_duplicate_groups(spark, sample_tables)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(
        result_df.collect(), brute_force.find_near_duplicate_groups(sample_rows)
    )


@pytest.mark.parametrize("block_nodes", [2, 12])
def test_groups_spanning_multiple_tiles_match_brute_force(spark, block_nodes):
    rows = generate_edge_case_rows()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_nodes=block_nodes
    ).drop("text_hash")
    assert_same_rows(result_df.collect(), brute_force.find_near_duplicate_groups(rows))


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark):
    rows = [
        (doc_id, " ".join(generate_words(0, 64) + generate_words(doc_id, 23)))
        for doc_id in range(1, 200)
    ]
    member_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def spy_block_pairs(members_df):
        member_counts.append(members_df.count())
        return original_block_pairs(members_df)

    with mock.patch.object(near_duplicates, "_block_pairs", spy_block_pairs):
        result_df = find_near_duplicates(make_documents_df(spark, rows), block_nodes=4)
    assert result_df.filter("kept").count() == len(rows) and member_counts == [0]


def test_edge_case_rows_match_brute_force(odd_documents):
    result_df = find_near_duplicates(odd_documents).drop("text_hash")
    assert_same_rows(
        result_df.collect(), brute_force.find_near_duplicate_groups(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected_ids = [1, 2, 3, 4, 5, 7, 9, 11, 11, None, None, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


def test_tile_of_near_duplicates_returns_only_spanning_tree_edges():
    rng = random.Random(2)
    minhash = MinHash()
    nodes = list(range(200))
    texts = pa.array(
        [" ".join(replace_random_words(generate_words(0, 200), 1, rng)) for _ in nodes]
    )
    signatures = minhash.sketch(texts).field("signature")
    tile = pa.table(
        {
            "node": nodes,
            "component": nodes,
            "visiting": [False] * 200,
            "text": texts,
            "tokens": signatures,
        }
    )
    assert len(minhash.links_in_tile(tile)) == 199


def test_collisions_at_threshold_follow_binomial_model_used_for_min_collisions():
    minhash, collisions = MinHash(), []
    for seed in range(1000):
        words = generate_words(seed, 44)
        full_signature, prefix_signature = map(
            minhash.signature,
            minhash.shingle_sets(pa.array([" ".join(words), " ".join(words[:34])])),
        )
        collisions.append(np.count_nonzero(full_signature == prefix_signature))
    assert np.mean(collisions) == pytest.approx(128 * 0.75, abs=0.6)
    assert np.var(collisions) == pytest.approx(128 * 0.75 * 0.25, rel=0.15)
    assert minhash.min_collisions == 71


def test_rejects_signature_too_short_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        MinHash(min_percent=20, coordinates=8)
