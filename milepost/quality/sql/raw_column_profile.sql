WITH frequencies AS (
    SELECT column_name, found, count(*) AS n
    FROM raw_accidents UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (found IS NULL), 0)::BIGINT AS n_null,
       count(found) AS n_distinct,
       coalesce(sum(n) FILTER (regexp_full_match(found, '-?[0-9]+(\.[0-9]+)?')), 0)::BIGINT AS n_numeric,
       coalesce(sum(n) FILTER (found <> trim(found, ' ')), 0)::BIGINT AS n_padded,
       max(length(found))::INTEGER AS max_length,
       first(found ORDER BY n DESC, found) FILTER (found IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (found IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
