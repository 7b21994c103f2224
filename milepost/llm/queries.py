"""Named queries that apply each corpus operator, with its production settings, to a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    size,
    transform,
    zeroifnull,
)

from milepost.llm.columns import list_sha256
from milepost.llm.decontamination import find_contamination
from milepost.llm.language import train_language_model, with_language
from milepost.llm.licenses import with_licenses
from milepost.llm.near_duplicates import find_near_duplicates
from milepost.llm.personal_data import PII_TYPES, with_personal_data
from milepost.llm.piece_lattice import load_piece_model
from milepost.llm.quality_rules import (
    STATISTIC_COLUMNS,
    learn_quality_rules,
    with_quality_flags,
    with_text_statistics,
)
from milepost.llm.sentence_pieces import decode_piece_ids, with_piece_encodings
from milepost.llm.sharding import record_size, with_shards
from milepost.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    CorpusTables,
    resolve_tokenizer_path,
)
from milepost.llm.token_counts import length_histogram, load_byte_bpe, token_count
from milepost.operators.frames import alias_columns
from milepost.sources.scratch import materialize

N_SHARDS = 24


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licenses and the strictest one with its terms and Dice coefficient (null if none)."""
    scanned = with_licenses(CorpusTables(spark, tables_dir).documents)
    strictest = (
        get("licenses", 0)[name].alias(name) for name in ("license", "terms", "dice")
    )
    return scanned.select(
        "doc_id", *strictest, array_join("licenses.license", ",").alias("all_licenses")
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language and its probability. The 25% ``held_out`` split is excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = CorpusTables(spark, tables_dir).documents.withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards in ``doc_id`` order, and return their positions and checksums.

    The sharding strategy (``law``) is ``bytes``. Adding a shard would move every boundary, so ``grown_shard`` is null.
    The checksum covers the text after sharding. Null text has no bytes, so it has the same size and checksum as an
    empty string.
    """
    documents = CorpusTables(spark, tables_dir).documents
    checksum = zeroifnull(crc32("text"))
    records = documents.select("doc_id", "text", checksum.alias("tie_breaker"))
    assigned = with_shards(
        records, N_SHARDS, record_size("text"), order=["doc_id", "tie_breaker"]
    )
    sharded = assigned.withColumn("text_crc32", checksum)
    strategy, grown_shard = alias_columns(
        law=lit("bytes"), grown_shard=lit(None).cast("int")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, similarity 0.75) and whether it is kept."""
    groups = find_near_duplicates(CorpusTables(spark, tables_dir).documents)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII, plus all spans, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    all_spans = col("personal_data")
    plain_spans = F.filter(all_spans, lambda span: ~span["disguised"])
    summary = alias_columns(
        base_sha256=list_sha256(format_spans(plain_spans)),
        spans=array_join(format_spans(all_spans), ","),
        n_disguised=(size(all_spans) - size(plain_spans)).cast("bigint"),
    )
    return with_personal_data(CorpusTables(spark, tables_dir).documents).select(
        "doc_id", *map(count_spans, PII_TYPES), *summary
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    tables = CorpusTables(spark, tables_dir)
    contamination = find_contamination(tables.documents, tables.benchmark)
    item_columns = alias_columns(
        n_items=size("item_ids").cast("bigint"),
        items_sha256=list_sha256(col("item_ids")),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def piece_encodings(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = with_piece_encodings(CorpusTables(spark, tables_dir).documents, model)
    n_pieces = array_size("piece_ids").cast("bigint").alias("n_pieces")
    decodes_exactly = (
        decode_piece_ids("piece_ids", model)
        .eqNullSafe(col("text"))
        .alias("decodes_exactly")
    )
    return encoded.select(
        "doc_id", n_pieces, "piece_ids", "score", "alternatives", decodes_exactly
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's statistics, its base check and quality filter results, and any rule that rejected it."""
    tables = CorpusTables(spark, tables_dir)
    statistics = materialize(
        with_text_statistics(tables.documents).select("doc_id", *STATISTIC_COLUMNS)
    )
    flagged = with_quality_flags(
        statistics, learn_quality_rules(statistics, tables.labels)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return flagged.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def token_length_histogram(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count, quantile and total tokens after truncation for each document length in tokens."""
    tokenizer = load_byte_bpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return length_histogram(
        CorpusTables(spark, tables_dir).documents, token_count("text", tokenizer)
    )
