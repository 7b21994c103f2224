SELECT table_name, min_rows::BIGINT AS min_rows, n_rows, n_rows >= min_rows AS passed
FROM (
    SELECT 'cities' AS table_name, count(*) AS n_rows FROM cities
    UNION ALL SELECT 'weather_conditions', count(*) FROM weather
    UNION ALL SELECT 'accidents', count(*) FROM fact
), (VALUES (1), (1000000)) AS minimums(min_rows)
