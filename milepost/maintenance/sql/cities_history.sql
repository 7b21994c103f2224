WITH publications AS MATERIALIZED (
    SELECT city AS city_name, state_code, record_timestamp,
           state, total_population, average_household_size, median_age, number_of_veterans
    FROM releases
    WHERE recordid IN (SELECT min(recordid) FROM releases GROUP BY city, state_code, record_timestamp)
      AND city IS NOT NULL AND state_code IS NOT NULL
), changes AS (
    SELECT *, (state, total_population, average_household_size, median_age, number_of_veterans) AS figures
    FROM publications
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY city_name, state_code ORDER BY record_timestamp)
)
SELECT city_name, state_code, (row_number() OVER in_time)::INTEGER AS version_no,
       state, total_population, average_household_size, median_age, number_of_veterans,
       record_timestamp AS valid_from, lead(record_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY city_name, state_code ORDER BY record_timestamp)
