WITH files AS (
    SELECT file_name, try_cast(regexp_extract(file_name, '_([0-9]+)_to', 1) AS BIGINT) AS row_from,
           try_cast(regexp_extract(file_name, 'to_([0-9]+)', 1) AS BIGINT) AS row_to,
           count(*) FILTER (record_no <> 0) AS n_records
    FROM accident_csv
    WHERE regexp_full_match(file_name, 'accidents/accidents_[0-9]{1,18}_to_[0-9]{1,18}[.]csv')
    GROUP BY ALL
), measured AS (
    SELECT *, row_to - row_from - n_records AS shortfall,
           row_from - coalesce(max(row_to) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS gap_before,
           lead(file_name) OVER in_order IS NULL AS is_last
    FROM files
    WHERE row_from < row_to
    WINDOW in_order AS (ORDER BY row_from, row_to, file_name)
)
SELECT * EXCLUDE (is_last), gap_before = 0 AND (shortfall = 0 OR (is_last AND shortfall > 0)) AS ok FROM measured
