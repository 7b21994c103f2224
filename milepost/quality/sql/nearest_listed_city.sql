WITH centres AS (
    SELECT city_name, state_code, avg(lat) AS lat, avg(lng) AS lng FROM listed WHERE lat + lng IS NOT NULL GROUP BY ALL
), unlisted AS (
    SELECT id AS accident_id, lat, lng FROM accidents ANTI JOIN listed USING (id) WHERE lat + lng IS NOT NULL
), nearest AS (
    SELECT accident_id, city_name, state_code,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - a.lng) / 2), 2)))) AS distance_km
    FROM unlisted a JOIN centres c ON c.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY distance_km, city_name, state_code) = 1
)
SELECT accident_id, city_name, state_code, distance_km FROM unlisted LEFT JOIN nearest USING (accident_id)
