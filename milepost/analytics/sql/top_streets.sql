SELECT city_name, state_code, (row_number() OVER ranked)::INTEGER AS place, street, n_accidents, n_severe,
       sum(n_accidents) OVER ranked / sum(n_accidents) OVER (PARTITION BY city_name, state_code) AS cumulative_share
FROM (
    SELECT city_name, state_code, trim(street, ' ') AS street, count(*) AS n_accidents,
           count(*) FILTER (severe) AS n_severe
    FROM listed
    WHERE trim(street, ' ') <> ''
    GROUP BY ALL
)
WINDOW ranked AS (PARTITION BY city_name, state_code ORDER BY n_accidents DESC, street)
QUALIFY place <= 5
