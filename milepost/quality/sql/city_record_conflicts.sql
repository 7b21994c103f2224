WITH figures AS (
    SELECT city AS city_name, state_code, recordid,
           unnest(['state', 'total_population', 'average_household_size', 'median_age', 'number_of_veterans'])
               AS figure,
           unnest([state, total_population::VARCHAR, average_household_size::VARCHAR, median_age::VARCHAR,
                   number_of_veterans::VARCHAR]) AS found
    FROM census
    WHERE city IS NOT NULL AND state_code IS NOT NULL
)
SELECT city_name, state_code, figure, count(*) AS n_records, count(DISTINCT [found]) AS n_values,
       count(*) - count(found) AS n_null, count(*) FILTER (found IS NOT DISTINCT FROM kept) AS n_agreeing
FROM (
    SELECT *, first_value(found) OVER (PARTITION BY city_name, state_code, figure ORDER BY recordid) AS kept
    FROM figures
)
GROUP BY ALL
HAVING n_values > 1
