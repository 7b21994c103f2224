WITH starts AS (
    SELECT *, lag(started) OVER (PARTITION BY city, state ORDER BY started, id) AS previous
    FROM accidents WHERE city || state IS NOT NULL AND started IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (started > previous + INTERVAL 60 MINUTES)
              OVER (PARTITION BY city, state ORDER BY started, id) AS episode_no
    FROM starts
)
SELECT city, state, min(started) AS episode_start, max(started) AS episode_end, count(*) AS n_accidents,
       count(*) FILTER (severe) AS n_severe
FROM numbered
GROUP BY city, state, episode_no
