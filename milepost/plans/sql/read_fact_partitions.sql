SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, severity, distance, description
FROM fact
WHERE start_date BETWEEN DATE '2018-12-01' AND DATE '2019-02-28'
