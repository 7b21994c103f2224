import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from milepost.errors import QualityError
from milepost.llm.language import (
    SampleLimits,
    filter_by_language,
    train_language_model,
    with_language,
)
from milepost.llm.logistic import FtrlTrainer, SparseMatrix, fit_temperature, softmax
from milepost.llm.queries import language_predictions
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_df

# Three synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "stuvwx", "cc": "абвгде"}
LABELLED_SCHEMA = "lang string, text string"


def generate_sentence(lang: str, seed: int, n_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ALPHABETS[lang], k=5)) for _ in range(n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_sentence(lang, seed))
        for lang in ALPHABETS
        for seed in range(30)
    ]
    return make_df(
        spark, [*rows, (None, "no label"), ("xx", None), ("xx", "123")], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_tables, corpus):
    rows = (
        language_predictions(spark, sample_tables)
        .join(corpus.documents, "doc_id")
        .collect()
    )
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows
    ]
    accuracy = np.mean([row.lang_pred == row.lang for row in rows if row.held_out])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    rows = [
        (doc_id, "bb" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "aa")
        for doc_id in range(40)
    ]
    documents_df = make_df(
        spark,
        [(doc_id, lang, generate_sentence(lang, doc_id)) for doc_id, lang in rows],
        f"doc_id bigint, {LABELLED_SCHEMA}",
    )
    documents_df.write.parquet((folder / "documents.parquet").path)
    assert {
        row.lang_pred for row in language_predictions(spark, folder.path).collect()
    } == {"aa"}


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = f"{generate_sentence('aa', 1, 3000)} {generate_sentence('cc', 2, 100_000).upper()}"
    assert (
        with_language(make_documents_df(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_edge_case_rows_get_known_language_or_undetermined(odd_documents, model):
    rows = with_language(odd_documents, model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    documents_df = make_documents_df(
        spark,
        enumerate(
            [
                generate_sentence("aa", 1),
                generate_sentence("bb", 1),
                None,
                "42",
                "日本語",
            ]
        ),
    )
    documents_df = documents_df.withColumn("score", lit("extra"))
    assert filter_by_language(documents_df, model, 0.9).select(
        "doc_id", "score"
    ).collect() == [(0, "extra"), (1, "extra")]
    assert [
        row.doc_id
        for row in filter_by_language(documents_df, model, 0.9, ["bb"]).collect()
    ] == [1]


def test_training_is_independent_of_partitioning(labelled):
    limits = SampleLimits(texts=16, chars=1000)
    baseline_model, repartitioned_model = (
        train_language_model(df, limits) for df in (labelled, labelled.repartition(5))
    )
    assert np.array_equal(
        baseline_model.weights.by_class, repartitioned_model.weights.by_class
    )


def test_predicts_undetermined_when_training_set_is_empty(spark, no_documents):
    model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert with_language(no_documents, model).collect() == []
    assert with_language(
        make_documents_df(spark, [(1, "a text")]), model
    ).collect() == [(1, "a text", "und", 0)]


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(QualityError, match="different values"):
        train_language_model(
            make_df(spark, [(str(i), "a text") for i in range(300)], LABELLED_SCHEMA)
        )


def test_l1_penalty_keeps_only_informative_features():
    rng, batches = np.random.default_rng(0), []
    for _ in range(40):
        labels = rng.integers(0, 3, 16)
        features = np.stack([labels, rng.integers(3, 200, 16)], axis=1).ravel()
        batches.append(
            (
                SparseMatrix(16, np.repeat(np.arange(16), 2), features, np.ones(32)),
                labels,
            )
        )
    sparse_weights, dense_weights = (
        FtrlTrainer(l1=l1).fit(batches, 200, 3) for l1 in (2.0, 0.0)
    )
    assert np.flatnonzero(sparse_weights.slots >= 0).tolist() == [0, 1, 2]
    assert np.count_nonzero(dense_weights.slots >= 0) > 150
    assert all(
        (sparse_weights.logits(examples).argmax(axis=1) == labels).all()
        for examples, labels in batches
    )


def test_fit_temperature_recovers_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
