SELECT id AS accident_id, 'severity' AS column_name, severity AS raw_value FROM accidents WHERE NOT graded
UNION ALL SELECT id, 'start_time', start_time FROM accidents WHERE started IS NULL
UNION ALL SELECT id, 'end_time', end_time FROM accidents WHERE ended IS NULL OR ended < started
UNION ALL
SELECT id, measure, found
FROM accidents
UNPIVOT (found FOR measure IN (distance, temperature, wind_speed, humidity, pressure, visibility, precipitation))
WHERE NOT regexp_full_match(found, '-?[0-9]+(\.[0-9]+)?')
   OR (measure <> 'temperature' AND try_cast(found AS DOUBLE) < 0)
   OR (measure = 'humidity' AND try_cast(found AS DOUBLE) > 100)
