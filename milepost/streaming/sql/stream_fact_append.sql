-- The weather ids are those of a stream that takes the whole table in one batch.
SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, severity, description, city_id, weather_condition_id, city_name, state_code,
       w.condition, w.wind_direction, w.airport_code
FROM listed f
LEFT JOIN weather w
  ON f.condition = w.condition AND f.wind_direction = w.wind_direction AND f.airport_code = w.airport_code
