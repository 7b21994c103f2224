import zlib
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from milepost.llm.queries import balanced_shards
from milepost.llm.sharding import record_size, with_shards, write_shards
from milepost.llm.statements import BALANCED_SHARDS_SQL
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.comparison import assert_matches_sql, assert_same_rows


def assert_balanced_and_contiguous(rows, n_shards):
    rows_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        rows_by_shard[row.shard].append(row)
    assert rows_by_shard.keys() <= set(range(n_shards))
    target_size = sum(row.size for row in rows) / n_shards
    max_row_size = max(row.size for row in rows)
    for shard_rows in (rows_by_shard[shard] for shard in range(n_shards)):
        *offsets, shard_size = accumulate((row.size for row in shard_rows), initial=0)
        assert [(row.slot, row.byte_offset) for row in shard_rows] == list(
            enumerate(offsets)
        )
        assert abs(shard_size - target_size) <= max_row_size


def test_sample_corpus_sharding_matches_global_window_sql(
    spark, sample_tables, sample_rows, many_tasks
):
    sharded_df = balanced_shards(spark, sample_tables)
    assert_matches_sql(
        sharded_df.drop("text_crc32"), BALANCED_SHARDS_SQL, sample_tables
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 24)
    checksums = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in sample_rows]
    assert_same_rows(sharded_df.select("doc_id", "text_crc32").collect(), checksums)


def test_checksums_are_computed_from_sharded_text(
    spark, sample_tables, sample_rows, monkeypatch
):
    def with_corrupted_shards(*args, **kwargs):
        # Simulate text corruption during sharding.
        return with_shards(*args, **kwargs).withColumn("text", concat("text", lit("?")))

    monkeypatch.setattr("milepost.llm.queries.with_shards", with_corrupted_shards)
    checksums = [
        (doc_id, zlib.crc32(f"{text}?".encode())) for doc_id, text in sample_rows
    ]
    assert_same_rows(
        balanced_shards(spark, sample_tables).select("doc_id", "text_crc32").collect(),
        checksums,
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_other_columns(odd_documents):
    rows = with_shards(odd_documents, 5, record_size("text"), ["doc_id"]).collect()
    assert_balanced_and_contiguous(rows, 5)
    expected = [
        (doc_id, len((text or "").encode()) + 8, "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.size, row.row) for row in rows], expected)


def test_null_text_has_same_checksum_as_empty_text(spark, odd_documents, folder):
    odd_documents.write.parquet((folder / "documents.parquet").path)
    checksums = [
        (doc_id, zlib.crc32((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        balanced_shards(spark, folder.path).select("doc_id", "text_crc32").collect(),
        checksums,
    )


def test_duplicate_rows_are_distributed_across_tasks_and_shards(spark, many_tasks):
    duplicates_df = spark.range(0, 4000, 1, 8).select(lit(1).alias("doc_id"))
    sharded_df = with_shards(duplicates_df, 10, lit(3), ["doc_id"])
    assert len(sharded_df.inputFiles()) > 3
    assert_balanced_and_contiguous(sharded_df.collect(), 10)


def test_petabyte_sizes_with_many_shards_do_not_overflow(spark):
    rows = (
        with_shards(spark.range(4), 1_000_000, lit(10**15), ["id"]).sort("id").collect()
    )
    assert [row.shard for row in rows] == [125_000, 375_000, 625_000, 875_000]


def test_rows_with_null_or_negative_size_are_assigned_to_first_shard(spark):
    sharded_df = with_shards(spark.range(3), 2, when(col("id") > 0, -1), ["id"]).sort(
        "id"
    )
    assert sharded_df.select("shard", "slot").collect() == [(0, 0), (0, 1), (0, 2)]


def test_empty_input_returns_no_rows(no_documents):
    assert with_shards(no_documents, 3, record_size("text"), ["doc_id"]).collect() == []


def test_written_shards_round_trip_in_corpus_order(
    spark, corpus, sample_rows, folder, many_tasks
):
    totals_df = write_shards(
        with_shards(corpus.documents, 6, record_size("text"), ["doc_id"]),
        folder / "shards",
    )
    written_df = spark.read.parquet((folder / "shards").path)
    assert written_df.sort("shard", "slot").select(
        "doc_id", "text"
    ).collect() == sorted(sample_rows)
    assert_same_rows(
        totals_df.collect(),
        written_df.groupBy("shard").agg(count("*"), F.sum("size")).collect(),
    )
