WITH timed AS (
    SELECT * FROM accidents WHERE state IS NOT NULL AND started IS NOT NULL
), hours AS (
    SELECT state, (slot // 24 + 1)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS hour_of_day, total
    FROM (SELECT state, total, unnest(range(168)) AS slot FROM (SELECT state, count(*) AS total FROM timed GROUP BY 1))
)
SELECT h.state, day_of_week, hour_of_day, count(id) AS n_accidents, count(*) FILTER (severe) AS n_severe,
       count(id) / any_value(total) AS "share"
FROM hours h
LEFT JOIN timed t ON t.state = h.state AND isodow(started) = day_of_week AND hour(started) = hour_of_day
GROUP BY ALL
