SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, timezone, severity, distance, description,
       temperature, wind_speed, humidity, pressure, visibility, precipitation,
       city_id, weather_condition_id, city_name, state_code, w.condition, w.wind_direction, w.airport_code
FROM landed_fact f
LEFT JOIN landed_weather w
  ON f.condition = w.condition AND f.wind_direction = w.wind_direction AND f.airport_code = w.airport_code
