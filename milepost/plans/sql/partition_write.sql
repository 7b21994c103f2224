SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, timezone, severity, distance, description,
       temperature, wind_speed, humidity, pressure, visibility, precipitation, city_id, weather_condition_id
FROM fact
LEFT JOIN weather USING (condition, wind_direction, airport_code)
