WITH compared AS (
    SELECT DISTINCT id AS accident_id,
           CASE WHEN b.city_id IS NULL THEN 'insert' WHEN a.city_id IS NULL THEN 'delete' ELSE 'update' END AS change,
           concat_ws(',',
               CASE WHEN b.city_id <> a.city_id THEN 'city' END,
               CASE WHEN b.description IS DISTINCT FROM a.description THEN 'description' END,
               CASE WHEN b.distance IS DISTINCT FROM a.distance THEN 'distance' END,
               CASE WHEN b.humidity IS DISTINCT FROM a.humidity THEN 'humidity' END,
               CASE WHEN b.precipitation IS DISTINCT FROM a.precipitation THEN 'precipitation' END,
               CASE WHEN b.pressure IS DISTINCT FROM a.pressure THEN 'pressure' END,
               CASE WHEN b.severity IS DISTINCT FROM a.severity THEN 'severity' END,
               CASE WHEN b.start_date IS DISTINCT FROM a.start_date THEN 'start_time' END,
               CASE WHEN b.temperature IS DISTINCT FROM a.temperature THEN 'temperature' END,
               CASE WHEN b.timezone IS DISTINCT FROM a.timezone THEN 'timezone' END,
               CASE WHEN b.visibility IS DISTINCT FROM a.visibility THEN 'visibility' END,
               CASE WHEN (b.has_weather OR a.has_weather) AND [b.condition, b.wind_direction, b.airport_code]
                         IS DISTINCT FROM [a.condition, a.wind_direction, a.airport_code] THEN 'weather' END,
               CASE WHEN b.wind_speed IS DISTINCT FROM a.wind_speed THEN 'wind_speed' END
           ) AS differing
    FROM fact b FULL JOIN next_fact a USING (id)
)
SELECT accident_id, change, CASE WHEN change = 'update' THEN differing END AS changed_columns
FROM compared
WHERE change <> 'update' OR differing <> ''
