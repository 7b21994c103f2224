"""Corpus pipeline: language filtering, near-deduplication, decontamination, PII redaction and tokenization.

Each stage takes a session, the previous stage's output, and the corpus table directory. Its result is written as
Parquet under ``spark.checkpoint.dir`` and read back, so executor loss never triggers recomputation of earlier stages.
All stages but the last preserve the input columns, whatever their names, and return empty output for empty input.
No stage truncates text, and each row is evaluated on its own text even if its id is null or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from milepost.llm.decontamination import drop_contaminated
from milepost.llm.language import filter_by_language, train_language_model
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.personal_data import redact_personal_data
from milepost.llm.piece_lattice import load_piece_model
from milepost.llm.sentence_pieces import with_piece_encodings
from milepost.llm.tables import PIECE_MODEL_FILE, CorpusTables, resolve_tokenizer_path
from milepost.sources.scratch import materialize_job


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep texts with a top probability above 50%.

    Null, empty and letterless texts are dropped. A null ``lang`` does not exclude a row, unless no document is labelled.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of duplicate rows and exact or near-duplicate texts.

    Null and empty texts never match other texts.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, CorpusTables(spark, sf_dir).benchmark)


def redact_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with tags and recompute ``n_chars``. All rows and nulls are preserved."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the best SentencePiece ids and next-best segmentations, or null for null text. All rows are preserved."""
    return with_piece_encodings(
        docs, load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_identifiers),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the cleaned, tokenized documents."""
    docs = CorpusTables(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
