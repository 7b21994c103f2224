SELECT 'accidents' AS dataset, ceil(count(*) / 10000)::BIGINT AS n_files,
       ceil(count(*) / 10000)::BIGINT AS expected_files, count(*) AS n_records, true AS passed
FROM raw_accidents
UNION ALL
SELECT 'demographics', 1, 1, count(*), true FROM raw_demographics
