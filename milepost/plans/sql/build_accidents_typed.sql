SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       started AS datetime, CASE WHEN graded THEN severity_number::INTEGER END AS severity,
       distance_number AS distance, description, temperature_number AS temperature,
       wind_speed_number AS wind_speed, humidity_number AS humidity, pressure_number AS pressure,
       visibility_number AS visibility, precipitation_number AS precipitation, city_id, weather_condition_id
FROM fact
LEFT JOIN weather USING (condition, wind_direction, airport_code)
