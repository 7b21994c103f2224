"""DuckDB SQL reference implementations of named queries, written for clarity rather than scale."""

# DuckDB has no CRC-32 function, so the checksum is omitted.
BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
placed AS (SELECT *, sum(size) OVER (ORDER BY doc_id) - size AS first_byte, sum(size) OVER () AS total FROM sized),
cut AS (SELECT *, ((2 * first_byte + size) * 24 // (2 * total))::INTEGER AS shard FROM placed)
SELECT doc_id, size, 'bytes' AS law, shard, row_number() OVER own - 1 AS slot, NULL::INTEGER AS grown_shard,
       (first_byte - min(first_byte) OVER own)::BIGINT AS byte_offset
FROM cut WINDOW own AS (PARTITION BY shard ORDER BY doc_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
        FROM stretches JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
