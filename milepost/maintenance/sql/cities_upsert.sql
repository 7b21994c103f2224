WITH released AS (
    SELECT city AS city_name, state_code,
           struct_pack(state, total_population, average_household_size, median_age, number_of_veterans) AS figures
    FROM releases
    QUALIFY row_number() OVER (PARTITION BY city, state_code ORDER BY record_timestamp DESC, recordid) = 1
), existing AS (
    SELECT city_id, city_name, state_code,
           struct_pack(state, total_population, average_household_size, median_age, number_of_veterans) AS figures
    FROM cities
)
SELECT coalesce(r.city_name, e.city_name) AS city_name, coalesce(r.state_code, e.state_code) AS state_code,
       unnest(coalesce(r.figures, e.figures)),
       CASE WHEN e.city_id IS NULL THEN 'inserted'
            WHEN coalesce(r.figures, e.figures) IS DISTINCT FROM e.figures THEN 'updated'
            ELSE 'unchanged' END AS action,
       e.city_id AS previous_id,
       coalesce(e.city_id, row_number() OVER (
           ORDER BY e.city_id NULLS LAST, r.city_name NULLS FIRST, r.state_code NULLS FIRST
       )) AS city_id
FROM existing e
FULL JOIN released r ON e.city_name IS NOT DISTINCT FROM r.city_name AND e.state_code IS NOT DISTINCT FROM r.state_code
