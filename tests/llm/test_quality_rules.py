import random

from pyspark.sql.functions import col

from milepost.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from milepost.llm.quality_rules import (
    STATISTIC_COLUMNS,
    learn_quality_rules,
    with_quality_flags,
    with_text_statistics,
)
from milepost.llm.queries import quality_verdicts
from milepost.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_df
from tests.support.comparison import assert_same_rows
from tests.support.inspection import get_query_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def features():
    return {name: col(name) for name in "xyz"}


def test_sample_corpus_statistics_match_brute_force(spark, sample_tables, sample_rows):
    expected_stats = [
        (doc_id, *brute_force.compute_text_statistics(text))
        for doc_id, text in sample_rows
    ]
    rows = quality_verdicts(spark, sample_tables).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_stats],
    )
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)


def test_statistics_handle_edge_cases_and_repetition_without_python_udf_or_shuffle(
    spark, odd_documents
):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(["a ", "b ", "A\t", "\n", "# "], k=i)))
        for i in range(60)
    ]
    stats_df = with_text_statistics(
        odd_documents.unionByName(
            make_documents_df(spark, rows), allowMissingColumns=True
        )
    )
    expected = [
        brute_force.compute_text_statistics(text) for _, text in EDGE_CASE_ROWS + rows
    ]
    assert stats_df.select(*STATISTIC_COLUMNS[:5]).collect() == expected
    assert [
        operator
        for operator in ("Python", "Exchange")
        if operator in get_query_plan(stats_df, "simple")
    ] == []


def test_learned_rules_predict_held_out_labels(corpus):
    stats_df = materialize(with_text_statistics(corpus.documents).drop("text"))
    rules = learn_quality_rules(stats_df, corpus.labels.filter("doc_id % 2 = 0"))
    predictions_df = with_quality_flags(stats_df, rules).filter(
        "not base_failed and doc_id % 2 = 1"
    )
    rows = predictions_df.join(corpus.labels, "doc_id").collect()
    assert {row.kept for row in rows} == {True, False}
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)


def test_decision_list_recovers_conjunctions_and_prunes_label_noise(spark):
    rng = random.Random(1)
    noise = [rng.choice([None, float("nan"), rng.random()]) for _ in range(4000)]
    points = [(rng.randint(0, 9), rng.randint(-5, 4), z) for z in noise]
    true_labels = [not (x > 7 or (x <= 2 and y > -1)) for x, y, _ in points]
    rows = [
        (*point, true_label, true_label != (rng.random() < 0.05))
        for point, true_label in zip(points, true_labels)
    ]
    rows.append((1, 1, float("inf"), False, None))
    training_df = make_df(
        spark, rows, "x int, y int, z double, truth boolean, label boolean"
    )

    model = learn_decision_list(training_df, features(), col("label"))

    assert [sorted(map(str, rule.conditions)) for rule in model.rules] == [
        ["x > 7.5"],
        ["x <= 2.5", "y > -0.5"],
    ]
    assert training_df.filter(model.verdict(features()) != col("truth")).isEmpty()


def test_first_matching_rule_applies_and_null_matches_no_condition(spark):
    rules = DecisionList(
        (
            Rule((Condition("x", True, 5),), True),
            Rule((Condition("y", False, 0),), False),
        ),
        True,
    )
    df = make_df(spark, [(9, 0), (1, 0), (None, None)], "x int, y int")
    actual = df.select(rules.verdict(features()), rules.reason(features())).collect()
    assert actual == [(True, "x > 5"), (False, "y <= 0"), (True, None)]


def test_only_base_checks_apply_without_usable_labels(
    spark, odd_documents, no_documents
):
    labels_df = make_df(spark, [(7, 0), (7, 1), (8, None), (None, 0)], LABELS_SCHEMA)
    stats_df = with_text_statistics(odd_documents)
    rules = learn_quality_rules(stats_df, labels_df)
    assert rules.rules == ()
    assert (
        learn_quality_rules(
            with_text_statistics(no_documents), make_df(spark, [], LABELS_SCHEMA)
        ).rules
        == ()
    )
    passed_df = with_quality_flags(stats_df, rules).filter("kept")
    assert [row.doc_id for row in passed_df.collect()] == [7, 7, 8, 9, 10, None]
