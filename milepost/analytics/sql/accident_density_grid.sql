WITH cells AS (
    SELECT floor(try_cast(start_lat AS DECIMAL(30, 24)) * 100)::INTEGER AS cell_y,
           floor(try_cast(start_lng AS DECIMAL(30, 24)) * 100)::INTEGER AS cell_x,
           count(*) AS n_accidents, count(*) FILTER (severe) AS n_severe
    FROM accidents WHERE lat + lng IS NOT NULL GROUP BY ALL
)
SELECT c.*, sum(n.n_accidents)::BIGINT AS n_around, count(*) FILTER (n.n_accidents >= c.n_accidents) = 1 AS is_peak
FROM cells c
JOIN cells n ON n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1 AND n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
GROUP BY ALL
