-- DuckDB keeps repeated member names and reads huge whole numbers as doubles; other tests cover those.
WITH RECURSIVE records AS (
    SELECT row_number() OVER () AS record_no, record
    FROM (
        SELECT unnest(items) AS record FROM json_items
        WHERE len(items) = len([item FOR item IN items IF json_type(item) = 'OBJECT'])
    )
),
found AS (
    SELECT record_no, member.key AS path, member.value FROM records, json_each(record) member
    UNION ALL
    SELECT record_no, found.path || if(json_type(found.value) = 'ARRAY', '[]', '.' || member.key), member.value
    FROM found, json_each(found.value) member WHERE json_type(found.value) IN ('OBJECT', 'ARRAY')
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'float' ELSE lower(json_type(value)) END AS json_type,
       count(*) AS n_values, count(DISTINCT record_no) AS n_records,
       count(DISTINCT record_no) / (SELECT count(*) FROM records) AS record_share
FROM found
GROUP BY 1, 2
