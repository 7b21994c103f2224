import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from milepost.llm.piece_lattice import load_piece_model
from milepost.llm.sentence_pieces import decode_piece_ids
from milepost.llm.tables import PIECE_MODEL_FILE, resolve_tokenizer_path
from milepost.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import make_df
from tests.support.comparison import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, sample_tables, corpus):
    outputs = [corpus.documents]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_tables)))
    raw, lang_filtered, deduplicated, decontaminated, redacted, _ = (
        dict(df.select("doc_id", "text").collect()) for df in outputs
    )

    assert [df.dtypes for df in outputs[1:5]] == [corpus.documents.dtypes] * 4
    assert len(lang_filtered) >= 0.995 * len(raw)
    assert deduplicated.keys() == {
        row[0]
        for row in brute_force.find_near_duplicate_groups(list(lang_filtered.items()))
        if row[-1]
    }
    contamination_rows = brute_force.compute_contamination(
        deduplicated.items(), corpus.benchmark.collect()
    )
    assert decontaminated.keys() == {
        row[0] for row in contamination_rows if not row[-1]
    }
    assert len(lang_filtered) > len(deduplicated) > len(decontaminated) == len(redacted)
    for doc_id, text in decontaminated.items():
        assert (redacted[doc_id] != text) == bool(
            brute_force.find_unobfuscated_identifiers(text)
        )
        assert brute_force.find_unobfuscated_identifiers(redacted[doc_id]) == []
    assert outputs[4].filter("n_chars <> length(text)").isEmpty()
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    assert (
        dict(
            outputs[5].select("doc_id", decode_piece_ids("piece_ids", model)).collect()
        )
        == redacted
    )


@pytest.mark.parametrize(
    ("wanted", "survivors"), [("true", [5, 7, 9, 11, 11, None]), ("false", [])]
)
def test_pipeline_handles_edge_case_and_empty_inputs(
    spark, odd_documents, folder, wanted, survivors
):
    documents_df = odd_documents.withColumn(
        "lang", when(col("doc_id") > 5, "en")
    ).filter(wanted)
    documents_df.write.parquet((folder / "documents.parquet").path)
    benchmark_df = make_df(spark, [(1, "smallest id")], "item_id bigint, text string")
    benchmark_df.write.parquet((folder / "benchmark.parquet").path)

    result_df = corpus_pipeline.run(spark, folder.path)

    assert_same_rows(
        result_df.select("doc_id", "kept").collect(),
        [(doc_id, "extra") for doc_id in survivors],
    )
