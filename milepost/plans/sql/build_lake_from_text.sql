WITH first_records AS (
    SELECT * FROM json_census
    QUALIFY row_number() OVER (
        PARTITION BY city, state_code ORDER BY recordid NULLS LAST, total_population NULLS LAST
    ) = 1
)
SELECT c.city AS city_name, c.state_code,
       CASE WHEN regexp_matches(start_time, '^\d{4}-\d\d-\d\d') AND start_time > '0001'
            THEN year(try_cast(left(start_time, 10) AS DATE))::INTEGER END AS "year",
       total_population, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(weather_condition || wind_direction || airport_code) AS n_with_weather
FROM csv_accidents a
JOIN first_records c ON a.city = c.city AND a.state = c.state_code
GROUP BY ALL
