SELECT id, severity, start_time, end_time, distance, description, city, state, timezone, airport_code,
       weather_timestamp, temperature, humidity, pressure, visibility, wind_direction, wind_speed, precipitation,
       weather_condition
FROM raw_accidents
