SELECT file_name,
       CASE WHEN names IS NULL THEN 'no_header' WHEN NOT usable THEN 'unusable'
            WHEN names = standard THEN 'standard' ELSE 'drifted' END AS status,
       len(names)::INTEGER AS n_columns,
       len([name FOR name IN names IF NOT list_contains(standard, name)])::INTEGER AS n_unknown,
       CASE WHEN names IS NOT NULL
            THEN coalesce(array_to_string([name FOR name IN required IF NOT list_contains(names, name)], ','), '')
       END AS missing_required,
       n_records
FROM (SELECT file_name, count(*) FILTER (record_no <> 0) AS n_records FROM csv_split GROUP BY ALL)
LEFT JOIN csv_headers USING (file_name), header_names
