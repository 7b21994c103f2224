WITH cells AS (
    SELECT date_trunc('month', start_date) AS period,
           unnest(['severity', 'state', 'timezone', 'wind_direction', 'weather_condition', 'distance', 'temperature',
                   'humidity', 'pressure', 'visibility', 'wind_speed', 'precipitation']) AS column_name,
           unnest([severity, state, timezone, wind_direction, weather_condition] || [
               CASE WHEN NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN 'text'
                    WHEN regexp_matches(v, '[1-9]') THEN 'number' WHEN v IS NOT NULL THEN 'zero' END
               FOR v IN [distance, temperature, humidity, pressure, visibility, wind_speed, precipitation]
           ]) AS category
    FROM accidents WHERE start_date IS NOT NULL
),
counts AS (SELECT period, column_name, category, count(*) AS n FROM cells GROUP BY ALL),
shifted AS (SELECT * REPLACE (period + INTERVAL 1 MONTH AS period) FROM counts),
pairs AS (
    SELECT coalesce(a.period, b.period) AS period, coalesce(a.column_name, b.column_name) AS column_name,
           coalesce(a.category, b.category) AS category, coalesce(a.n, 0) AS n_now, coalesce(b.n, 0) AS n_then
    FROM counts a FULL JOIN shifted b
      ON a.period = b.period AND a.column_name = b.column_name AND a.category IS NOT DISTINCT FROM b.category
),
sized AS (
    SELECT *, (sum(n_now) OVER own)::BIGINT AS n_accidents, (sum(n_then) OVER own)::BIGINT AS n_before
    FROM pairs WINDOW own AS (PARTITION BY period, column_name)
)
SELECT column_name, year(period)::INTEGER AS "year", month(period)::INTEGER AS "month", n_accidents, n_before,
       sum(if(n_then = 0, n_now, 0))::BIGINT AS n_unseen,
       sum(abs(n_now / n_accidents - n_then / n_before)) / 2 AS shift,
       first(category ORDER BY n_then * n_accidents - n_now * n_before, category)
           FILTER (category IS NOT NULL AND n_now * n_before > n_then * n_accidents) AS top_gain
FROM sized
WHERE n_accidents > 0 AND n_before > 0
GROUP BY ALL
