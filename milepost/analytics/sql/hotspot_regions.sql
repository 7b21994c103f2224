WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS cell
    FROM (
        SELECT floor(try_cast(start_lat AS DECIMAL(30, 24)) * 100)::INTEGER AS cell_y,
               floor(try_cast(start_lng AS DECIMAL(30, 24)) * 100)::INTEGER AS cell_x,
               count(*) AS n, count(*) FILTER (severe) AS severe
        FROM accidents WHERE lat + lng IS NOT NULL GROUP BY ALL HAVING n >= 5
    )
), adjacent AS MATERIALIZED (
    SELECT c.cell, n.cell AS neighbour
    FROM dense c
    JOIN dense n ON n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1 AND n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
), reached(origin, cell) AS (
    SELECT cell, cell FROM dense
    UNION SELECT origin, neighbour FROM reached JOIN adjacent USING (cell) WHERE origin < neighbour
)
SELECT arg_min(cell_y, cell) AS anchor_y, arg_min(cell_x, cell) AS anchor_x, count(*) AS n_cells,
       sum(n)::BIGINT AS n_accidents, sum(severe)::BIGINT AS n_severe, max(n) AS peak_accidents
FROM dense JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
GROUP BY region
