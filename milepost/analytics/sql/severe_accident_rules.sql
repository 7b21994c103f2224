WITH kept AS (
    SELECT severe, [item FOR item IN [
               'crossing=' || crossing, 'junction=' || junction, 'side=' || side, 'state=' || state,
               'sunrise_sunset=' || sunrise_sunset, 'traffic_signal=' || traffic_signal,
               'weather_condition=' || weather_condition, 'wind_direction=' || wind_direction
           ] IF item IS NOT NULL] AS own
    FROM accidents WHERE graded
), subsets AS (
    SELECT severe, [own[place + 1] FOR place IN range(len(own)) IF (mask >> place) & 1 = 1] AS chosen
    FROM (SELECT *, unnest(range(1, 1 << len(own))) AS mask FROM kept)
)
SELECT array_to_string(chosen, ';') AS items, len(chosen)::INTEGER AS n_items, count(*) AS n_accidents,
       count(*) FILTER (severe) AS n_severe, avg(severe::INTEGER) AS confidence,
       avg(severe::INTEGER) / (SELECT avg(severe::INTEGER) FROM kept) AS lift
FROM subsets
GROUP BY chosen
HAVING n_severe * 200 >= (SELECT count(*) FROM kept)
