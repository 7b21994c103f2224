SELECT city, state, date_trunc('hour', started) - to_hours(back) AS window_start,
       count(DISTINCT id) AS n_accidents, count(DISTINCT id) FILTER (severe) AS n_severe
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM deliveries WHERE city || state IS NOT NULL AND started IS NOT NULL)
GROUP BY ALL
HAVING n_accidents >= 2 AND n_severe >= 1
