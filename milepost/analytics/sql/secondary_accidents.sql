WITH placed AS (
    SELECT id, lat, lng, started, ended FROM accidents WHERE started IS NOT NULL AND lat + lng IS NOT NULL
)
SELECT a.id AS accident_id, count(*) AS n_secondary, first(b.id ORDER BY b.started, b.id) AS first_secondary_id,
       min(date_diff('second', a.started, b.started)) AS first_gap_seconds
FROM placed a
JOIN placed b ON b.started > a.started AND b.started <= a.started + INTERVAL 2 HOURS
WHERE date_diff('second', b.started, a.ended) >= 0
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= 1.5
GROUP BY ALL
