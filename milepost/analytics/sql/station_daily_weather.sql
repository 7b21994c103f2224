SELECT airport_code, reading_time::DATE AS reading_date, count(*) AS n_readings, sum(carriers)::BIGINT AS n_accidents,
       min(temperature_number) AS min_temperature, max(temperature_number) AS max_temperature,
       avg(humidity_number) AS avg_humidity, min(visibility_number) AS min_visibility,
       count(*) FILTER (precipitation_number > 0) AS n_wet
FROM (
    SELECT *, count(*) OVER (PARTITION BY airport_code, reading_time) AS carriers
    FROM accidents
    WHERE airport_code IS NOT NULL AND reading_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_code, reading_time ORDER BY id) = 1
)
GROUP BY ALL
