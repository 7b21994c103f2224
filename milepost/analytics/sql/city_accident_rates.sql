WITH rates AS (
    SELECT c.city_name, c.state_code, "year"::INTEGER AS "year", c.total_population, count(id) AS n_accidents,
           CASE WHEN c.total_population > 0 THEN count(id) * 100000 / c.total_population END AS per_100k
    FROM (SELECT *, unnest(range(2016, 2020)) AS "year" FROM cities WHERE city_name || state_code IS NOT NULL) c
    LEFT JOIN fact f ON f.city_id = c.city_id AND year(f.start_date) = c."year"
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN per_100k IS NOT NULL
               THEN rank() OVER (PARTITION BY state_code, "year" ORDER BY per_100k DESC NULLS LAST)
          END::INTEGER AS state_rank
FROM rates
