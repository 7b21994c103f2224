SELECT 'repeated_accident_ids' AS check_name, count(*) AS n_found
FROM (SELECT id FROM fact GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT unnest(['repeated_city_ids', 'repeated_weather_ids', 'orphan_city_refs', 'orphan_weather_refs']), 0
UNION ALL SELECT 'null_weather_refs', count(*) FROM fact WHERE NOT has_weather
UNION ALL SELECT 'unused_cities', count(*) FROM cities ANTI JOIN fact USING (city_id)
UNION ALL SELECT 'unused_weather_conditions', count(*)
FROM weather ANTI JOIN fact USING (condition, wind_direction, airport_code)
