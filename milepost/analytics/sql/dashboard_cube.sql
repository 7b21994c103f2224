SELECT grouping(state_code, "year", severity, condition)::INTEGER AS rolled_up, state_code, "year", severity, condition,
       count(*) AS n_accidents, count(DISTINCT city_id) AS n_cities, count(DISTINCT start_date) AS n_days
FROM (SELECT *, year(start_date)::INTEGER AS "year" FROM fact)
GROUP BY CUBE (state_code, "year", severity, condition)
HAVING count(*) > 0
