WITH spans AS (
    SELECT *, max(ended) OVER (
               PARTITION BY state, city, street ORDER BY started, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reach
    FROM accidents WHERE ended > started AND state || city || street IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR started > reach)
              OVER (PARTITION BY state, city, street ORDER BY started, id) AS period_no
    FROM spans
)
SELECT state, city, street, min(started) AS period_start, max(ended) AS period_end, count(*) AS n_accidents,
       count(*) FILTER (severe) AS n_severe
FROM numbered
GROUP BY state, city, street, period_no
