SELECT DISTINCT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, severity, distance, description, a.city AS city_name, state_code, condition, backfilled
FROM next_rows a
JOIN (
    SELECT city, state_code, bool_and(is_later) AS backfilled
    FROM (SELECT city, state_code, false AS is_later FROM census UNION ALL SELECT city, state_code, true FROM releases)
    GROUP BY ALL
) c ON a.city = c.city AND a.state = c.state_code
