SELECT CASE WHEN visibility_number IS NULL OR visibility_number < 0 THEN 'unknown'
            WHEN visibility_number < 1 THEN 'poor' WHEN visibility_number < 5 THEN 'reduced'
            ELSE 'good' END AS visibility_band,
       CASE WHEN precipitation_number IS NULL OR precipitation_number < 0 THEN 'unknown'
            WHEN precipitation_number = 0 THEN 'none' WHEN precipitation_number < 0.1 THEN 'light'
            ELSE 'heavy' END AS precipitation_band,
       count(*) AS n_accidents,
       count(*) FILTER (severity = '1') AS severity_1, count(*) FILTER (severity = '2') AS severity_2,
       count(*) FILTER (severity = '3') AS severity_3, count(*) FILTER (severity = '4') AS severity_4,
       count(*) FILTER (NOT graded) AS severity_other
FROM fact
GROUP BY ALL
