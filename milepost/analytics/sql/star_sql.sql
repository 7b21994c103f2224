SELECT state_code, year(start_date)::INTEGER AS "year", condition, count(*) AS n_accidents,
       count(*) FILTER (severe) AS n_severe, count(DISTINCT city_id) AS n_cities,
       avg(visibility_number) AS avg_visibility
FROM fact
GROUP BY ALL
