WITH daily AS (
    SELECT city_name, state_code, start_date, count(*) AS n FROM fact GROUP BY ALL
), baselines AS (
    SELECT d.city_name, d.state_code, d.start_date, d.n,
           coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM daily d
    LEFT JOIN daily b ON b.city_name = d.city_name AND b.state_code = d.state_code
                     AND b.start_date BETWEEN d.start_date - 28 AND d.start_date - 1
    WHERE d.n >= 3 AND d.start_date >= DATE '2016-02-29'
    GROUP BY ALL
)
SELECT city_name, state_code, start_date AS spike_date, n AS n_accidents,
       total / 28 AS baseline_mean, sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * (28 * squares - total * total)
