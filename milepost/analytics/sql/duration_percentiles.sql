SELECT city_name, state_code, severity, len(sorted) AS n_accidents,
       sorted[(len(sorted) * 50 + 99) // 100] AS p50_seconds, sorted[(len(sorted) * 90 + 99) // 100] AS p90_seconds,
       sorted[(len(sorted) * 99 + 99) // 100] AS p99_seconds, sorted[-1] AS max_seconds
FROM (
    SELECT city_name, state_code, severity, list_sort(list(date_diff('second', started, ended))) AS sorted
    FROM listed WHERE ended > started GROUP BY ALL
)
