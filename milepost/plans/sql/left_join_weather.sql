SELECT id AS accident_id, weather_condition AS condition, wind_direction, airport_code, weather_condition_id
FROM accident_rows
LEFT JOIN weather USING (condition, wind_direction, airport_code)
