WITH spelled AS (
    SELECT *, translate(trim(wind_direction, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS word,
           count(*) OVER (PARTITION BY airport_code) AS at_station
    FROM accidents WHERE airport_code IS NOT NULL
)
SELECT airport_code,
       CASE WHEN word IN ('NORTH', 'EAST', 'SOUTH', 'WEST') THEN left(word, 1)
            WHEN word = 'VARIABLE' THEN 'VAR'
            WHEN word IN ('N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW',
                          'W', 'WNW', 'NW', 'NNW', 'CALM', 'VAR') THEN word
            ELSE 'UNKNOWN' END AS direction,
       count(*) AS n_accidents, count(*) / any_value(at_station) AS "share",
       avg(wind_speed_number) FILTER (wind_speed_number >= 0) AS avg_wind_speed
FROM spelled
GROUP BY ALL
