-- DuckDB reads a repeated local time as the later of the two. So the offset of the day before is tried
-- first, and kept if it leads back to the local time.
WITH times AS (
    SELECT id, unnest([true, false]) AS is_start, unnest([started, ended]) AS local_time,
           CASE WHEN timezone IN ('US/Eastern', 'US/Central', 'US/Mountain', 'US/Pacific') THEN timezone END AS zone
    FROM accidents
), converted AS (
    SELECT id, is_start, timezone(zone, local_time - INTERVAL 24 HOURS) + INTERVAL 24 HOURS AS by_old_offset,
           timezone('UTC', CASE WHEN timezone(zone, by_old_offset) = local_time THEN by_old_offset
                                ELSE timezone(zone, local_time) END) AS utc
    FROM times
)
SELECT *, date_diff('second', start_utc, end_utc) AS elapsed_seconds
FROM (
    SELECT id AS accident_id, max(utc) FILTER (is_start) AS start_utc, max(utc) FILTER (NOT is_start) AS end_utc
    FROM converted GROUP BY id
)
