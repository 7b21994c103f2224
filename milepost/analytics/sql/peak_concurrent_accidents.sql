WITH steps AS (
    SELECT city_name, state_code, moment, sum(step) AS change, count(*) FILTER (step = 1) AS n_starts
    FROM (SELECT *, unnest([started, ended]) AS moment, unnest([1, -1]) AS step FROM listed WHERE ended > started)
    GROUP BY ALL
), levels AS (
    SELECT *, sum(change) OVER in_time AS n_open, date_diff('second', moment, lead(moment) OVER in_time) AS lasts
    FROM steps
    WINDOW in_time AS (PARTITION BY city_name, state_code ORDER BY moment)
)
SELECT city_name, state_code, sum(n_starts)::BIGINT AS n_accidents, max(n_open)::BIGINT AS peak_open,
       first(moment ORDER BY n_open DESC, moment) AS peak_at, (sum(lasts) FILTER (n_open > 0))::BIGINT AS busy_seconds
FROM levels
GROUP BY ALL
