SELECT 'accidents' AS table_name, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       count(*) AS n_rows, count(DISTINCT city_id) AS n_cities,
       count(DISTINCT (condition, wind_direction, airport_code)) FILTER (has_weather) AS n_weather
FROM landed_fact
GROUP BY ALL
UNION ALL
SELECT 'cities', NULL, NULL, count(*), count(*), NULL FROM cities
UNION ALL
SELECT 'weather_conditions', NULL, NULL, count(*), NULL, count(*) FROM landed_weather
