WITH months AS (
    SELECT s.state_code, month_start::DATE AS month_start, count(id) AS n_accidents
    FROM (
        SELECT state_code, unnest(range(DATE '2016-02-01', DATE '2020-01-01', INTERVAL 1 MONTH)) AS month_start
        FROM (SELECT DISTINCT state_code FROM fact)
    ) s
    LEFT JOIN fact f ON f.state_code = s.state_code AND date_trunc('month', f.start_date) = s.month_start
    GROUP BY ALL
)
SELECT *, (sum(n_accidents) OVER in_time)::BIGINT AS running_total,
       CASE WHEN row_number() OVER in_time > 2 THEN avg(n_accidents) OVER (in_time ROWS 2 PRECEDING) END
           AS moving_avg_3,
       (n_accidents - lag(n_accidents, 12) OVER in_time) / nullif(lag(n_accidents, 12) OVER in_time, 0) AS year_change
FROM months
WINDOW in_time AS (PARTITION BY state_code ORDER BY month_start)
