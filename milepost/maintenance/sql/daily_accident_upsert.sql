SELECT DISTINCT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, severity, distance, description, city_name, state_code, condition
FROM next_fact
