SELECT DISTINCT weather_condition AS condition, wind_direction, airport_code FROM raw_accidents
