WITH measured AS MATERIALIZED (
    SELECT row_no,
           unnest(['distance', 'humidity', 'precipitation', 'pressure', 'severity', 'temperature', 'visibility',
                   'wind_speed']) AS measure,
           unnest([distance_number, humidity_number, precipitation_number, pressure_number, severity_number,
                   temperature_number, visibility_number, wind_speed_number]) AS found
    FROM (SELECT *, row_number() OVER () AS row_no FROM fact)
), cases AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
           CASE WHEN b.found IS NOT NULL THEN a.found END AS x, CASE WHEN a.found IS NOT NULL THEN b.found END AS y
    FROM measured a JOIN measured b ON a.row_no = b.row_no AND a.measure < b.measure
)
SELECT measure_a, measure_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM cases
GROUP BY ALL
