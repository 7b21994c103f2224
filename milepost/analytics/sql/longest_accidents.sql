SELECT state_code, year(start_date)::INTEGER AS "year",
       (row_number() OVER (PARTITION BY state_code, year(start_date) ORDER BY distance_number DESC, id))::INTEGER
           AS place,
       id AS accident_id, city_name, start_date, distance_number AS distance, severity
FROM listed
WHERE start_date IS NOT NULL AND distance_number > 0
QUALIFY place <= 10
