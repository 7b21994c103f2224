SELECT year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       count(*) FILTER (NOT rebuilt) AS n_before, count(*) FILTER (rebuilt) AS n_after
FROM (SELECT start_date, false AS rebuilt FROM fact UNION ALL SELECT start_date, true FROM next_fact)
GROUP BY ALL
