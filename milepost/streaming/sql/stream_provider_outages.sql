WITH gaps AS (
    SELECT provider, lag(received_at) OVER (PARTITION BY provider ORDER BY received_at) AS silent_from,
           received_at AS resumed_at
    FROM deliveries WHERE provider IS NOT NULL
    QUALIFY resumed_at > silent_from + INTERVAL 3 HOURS
)
SELECT g.*, count(*) AS n_catch_up
FROM gaps g
JOIN deliveries d
  ON d.provider = g.provider AND d.received_at >= resumed_at AND d.received_at < resumed_at + INTERVAL 15 MINUTES
GROUP BY ALL
