SELECT condition, wind_direction, airport_code, false AS is_new, weather_condition_id AS previous_id,
       weather_condition_id
FROM weather
UNION ALL
SELECT *, true, NULL, (SELECT count(*) FROM weather)
       + row_number() OVER (ORDER BY condition NULLS FIRST, wind_direction NULLS FIRST, airport_code NULLS FIRST)
FROM (
    SELECT weather_condition AS condition, wind_direction, airport_code FROM accident_updates
    EXCEPT SELECT condition, wind_direction, airport_code FROM weather
)
