SELECT id AS accident_id, start_date, CASE WHEN graded THEN severity_number::INTEGER END AS severity,
       distance_number AS distance, temperature_number AS temperature, visibility_number AS visibility,
       precipitation_number AS precipitation, description, city_name, state_code, total_population, median_age,
       condition, CASE WHEN has_weather THEN wind_direction END AS wind_direction,
       CASE WHEN has_weather THEN airport_code END AS airport_code
FROM listed
