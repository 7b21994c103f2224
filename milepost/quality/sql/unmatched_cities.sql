-- DuckDB's levenshtein counts bytes, so each pair's letters are first mapped to one byte each.
WITH unmatched AS (
    SELECT a.city, a.state, count(*) AS n_rows
    FROM raw_accidents a ANTI JOIN cities c ON a.city = c.city_name AND a.state = c.state_code
    GROUP BY ALL
), pairs AS (
    SELECT u.city, u.state, city_name, state_code,
           regexp_extract_all(lower(trim(u.city, ' ')), '(?s).') AS written,
           regexp_extract_all(lower(trim(city_name, ' ')), '(?s).') AS official
    FROM unmatched u JOIN cities c ON lower(trim(u.state, ' ')) = lower(trim(c.state_code, ' '))
    WHERE u.city IS NOT NULL AND city_name IS NOT NULL
), best AS (
    SELECT city, state, city_name AS suggested_city, state_code AS suggested_state_code,
           levenshtein(
               coalesce(array_to_string([chr(list_position(written || official, x)) FOR x IN written], ''), ''),
               coalesce(array_to_string([chr(list_position(written || official, x)) FOR x IN official], ''), '')
           )::INTEGER AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY city, state ORDER BY edit_distance, city_name, state_code) = 1
)
SELECT * FROM unmatched LEFT JOIN best USING (city, state)
