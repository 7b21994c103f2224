WITH per_city AS (
    SELECT c.*, count(id) * 100000 / c.total_population AS per_100k, avg(severe::INTEGER) AS severe_share
    FROM cities c LEFT JOIN (SELECT id, city_id AS linked_id, severe FROM fact) ON linked_id = c.city_id
    WHERE c.city_name || c.state_code IS NOT NULL AND c.total_population > 0
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
), cases AS (
    SELECT outcome, y, unnest(['total_population', 'median_age', 'average_household_size', 'veteran_share']) AS factor,
           unnest([total_population, median_age, average_household_size, number_of_veterans / total_population]) AS x
    FROM (
        SELECT *, unnest(['per_100k', 'severe_share']) AS outcome, unnest([per_100k, severe_share]) AS y FROM per_city
    )
)
SELECT outcome, factor, count(x) AS n_cities,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM (
    SELECT outcome, factor, CASE WHEN isfinite(x + y) THEN x END AS x, CASE WHEN isfinite(x + y) THEN y END AS y
    FROM cases
)
GROUP BY ALL
