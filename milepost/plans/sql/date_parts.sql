SELECT id AS accident_id, start_time AS raw_start_time, start_date AS start_time,
       year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month"
FROM accident_rows
