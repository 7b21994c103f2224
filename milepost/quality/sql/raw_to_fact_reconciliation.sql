SELECT a.state, year(start_date)::INTEGER AS "year", count(*) AS n_raw,
       count(*) FILTER (a.city IS NULL OR a.state IS NULL) AS n_missing_key,
       count(a.city || a.state) - count(city_id) AS n_unlisted,
       count(city_id) AS n_fact,
       count(city_id) - count(DISTINCT id) FILTER (city_id IS NOT NULL) AS n_repeats,
       count(city_id) FILTER (NOT has_weather) AS n_without_weather,
       count(city_id) / count(*) AS kept_share
FROM accident_rows a
LEFT JOIN cities c ON a.city = c.city_name AND a.state = c.state_code
GROUP BY ALL
