SELECT state_code, start_date, count(*) AS n_accidents, count(*) FILTER (severe) AS n_severe
FROM latest l JOIN cities c ON l.city = c.city_name AND l.state = c.state_code
WHERE start_date IS NOT NULL
GROUP BY ALL
