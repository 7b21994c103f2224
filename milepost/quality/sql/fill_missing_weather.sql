WITH measured AS (
    SELECT id, airport_code, started, reading_time,
           unnest(['temperature', 'humidity', 'pressure', 'visibility', 'wind_speed']) AS measure,
           unnest([temperature_number, humidity_number, pressure_number, visibility_number, wind_speed_number])
               AS found
    FROM accidents
)
SELECT gap.id AS accident_id, gap.measure, reading.found AS filled_value, reading.reading_time
FROM (SELECT * FROM measured WHERE found IS NULL) gap
LEFT JOIN (SELECT * FROM measured WHERE found IS NOT NULL) reading
  ON gap.airport_code = reading.airport_code AND gap.measure = reading.measure
 AND reading.reading_time BETWEEN gap.started - INTERVAL 24 HOURS AND gap.started
QUALIFY row_number() OVER (PARTITION BY gap.id, gap.measure ORDER BY reading.reading_time DESC, reading.id) = 1
