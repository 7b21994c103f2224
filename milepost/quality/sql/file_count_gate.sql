SELECT prefix, expected_files::BIGINT AS expected_files, count(file_name) AS n_files,
       count(*) FILTER (NOT starts_with(file_name, prefix || '/')) AS n_outside,
       count(file_name) = expected_files AS passed
FROM (VALUES ('accidents', 298), ('demographics', 1)) AS gates(prefix, expected_files)
LEFT JOIN (SELECT file_name FROM accident_csv UNION SELECT file_name FROM demographics_json)
  ON starts_with(file_name, prefix)
GROUP BY prefix, gates.expected_files
