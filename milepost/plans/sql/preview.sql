SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, timezone, severity, distance, description,
       temperature, wind_speed, humidity, pressure, visibility, precipitation, city_name, state_code,
       condition, CASE WHEN has_weather THEN wind_direction END AS wind_direction,
       CASE WHEN has_weather THEN airport_code END AS airport_code
FROM fact
ORDER BY length(id), id
LIMIT 5
