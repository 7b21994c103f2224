import hashlib
import random

from milepost.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from milepost.llm.queries import benchmark_contamination
from milepost.llm.statements import BENCHMARK_CONTAMINATION_SQL
from milepost.sources import lookups
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_words,
    with_clashing_columns,
)
from tests.support.comparison import assert_matches_sql, assert_same_rows

COMPARED_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id bigint, text string"))


def test_sample_corpus_matches_brute_force_and_sql(
    spark, sample_tables, sample_rows, corpus
):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force.compute_contamination(
            sample_rows, corpus.benchmark.collect()
        )
    ]
    result_df = benchmark_contamination(spark, sample_tables)
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df.collect(), expected)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, sample_tables)


def test_finds_overlapping_ngrams_of_all_sizes_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["ya", "YA", "né"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        (i, generate_text(length))
        for i, length in enumerate([7, 8, 9, 10, 11, 12, 13, 13, 14, 20, 30, 40])
    ]
    items += [(20, "rare"), (100, "rare né"), (3, "ya rare ya")]
    rows = [
        (
            i,
            generate_text(rng.randint(0, 60))
            + "rare " * (i % 7 == 0)
            + generate_text(i % 3),
        )
        for i in range(300)
    ]

    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        result_df.select(*COMPARED_COLUMNS).collect(),
        brute_force.compute_contamination(rows, items),
    )


def test_edge_case_documents_and_items_match_brute_force(spark, odd_documents):
    suffix = EDGE_CASE_ROWS[10][1][-200:]
    items = [
        (1, None),
        (2, "?!"),
        (None, "no id"),
        (3, "WORD"),
        (3, "WORD"),
        (10, suffix),
        (9, suffix),
        (4, "É É"),
    ]
    result_df = find_contamination(odd_documents, make_benchmark_df(spark, items))
    assert_same_rows(
        result_df.select(*COMPARED_COLUMNS).collect(),
        brute_force.compute_contamination(EDGE_CASE_ROWS, items),
    )


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    item = generate_words(0, 13)
    texts = [
        item + generate_words(1, 247),
        item + generate_words(1, 248),
        item[:12],
        item[:6],
        item[6:],
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(0, " ".join(item))])
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 4]


def test_lower_containment_threshold_matches_one_substitution_at_any_position(spark):
    item = generate_words(0, 13)
    texts = [item[:i] + ["changed"] + item[i + 1 :] for i in range(13)] + [
        item[:9] + ["changed"] * 4
    ]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, [(0, " ".join(item))])
    clean_df = drop_contaminated(
        documents_df, benchmark_df, ContaminationRule(containment_percent=70)
    )
    assert [row.doc_id for row in clean_df.collect()] == [13]


def test_empty_inputs_produce_no_matches(spark, no_documents):
    assert (
        find_contamination(
            no_documents, make_benchmark_df(spark, [(0, "an item")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a text")]), make_benchmark_df(spark, [])
    )
    assert result_df.select(*COMPARED_COLUMNS).collect() == [(1, 2, 0, [], False)]
