WITH RECURSIVE placed AS (
    SELECT id, provider, lat, lng, started FROM accidents WHERE started IS NOT NULL AND lat + lng IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM placed a
    JOIN placed b ON b.started BETWEEN a.started - INTERVAL 10 MINUTES AND a.started + INTERVAL 10 MINUTES
    WHERE a.provider <> b.provider
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) <= 0.25
), reached(origin, id) AS (
    SELECT id, id FROM accidents
    UNION SELECT origin, other FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS accident_id, incident_id, count(*) OVER (PARTITION BY incident_id) AS n_reports,
       count(DISTINCT provider) OVER (PARTITION BY incident_id) AS n_providers
FROM accidents JOIN (SELECT id, min(origin) AS incident_id FROM reached GROUP BY id) USING (id)
