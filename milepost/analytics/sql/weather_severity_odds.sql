WITH kept AS (
    SELECT * FROM listed WHERE graded AND has_weather
), cells AS (
    SELECT city_id, condition, count(*) FILTER (severe) AS a, count(*) FILTER (NOT severe) AS b FROM kept GROUP BY ALL
), strata AS (
    SELECT city_id, count(*) AS n, count(*) FILTER (severe) AS all_severe FROM kept GROUP BY ALL
)
SELECT condition, sum(a + b)::BIGINT AS n_accidents, sum(a)::BIGINT AS n_severe,
       sum(a * (n - all_severe - b) / n) / nullif(sum(b * (all_severe - a) / n), 0) AS odds_ratio
FROM cells JOIN strata USING (city_id)
GROUP BY ALL
