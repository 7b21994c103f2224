WITH runs AS (
    SELECT *, received_at::DATE + (hour(received_at) >= 7)::INTEGER AS run_date,
           row_number() OVER (PARTITION BY id ORDER BY received_at, update_id) = 1
               AND id NOT IN (SELECT id FROM raw_accidents) AS is_new
    FROM deliveries
)
SELECT run_date, provider, count(*) AS n_deliveries, count(*) FILTER (is_new) AS n_new,
       count(*) - count(start_date) AS n_undated, count(DISTINCT date_trunc('month', start_date)) AS n_months,
       quantile_disc(run_date - start_date, 0.5)::INTEGER AS median_lag_days,
       max(run_date - start_date)::INTEGER AS max_lag_days
FROM runs
GROUP BY ALL
