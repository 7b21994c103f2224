SELECT state, city, street, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM raw_accidents
WHERE state || city || street IS NOT NULL
GROUP BY state, city, street
QUALIFY approx_rows * 1000 >= n_total
