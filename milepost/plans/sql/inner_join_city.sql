SELECT id AS accident_id, city_name, state_code, city_id FROM fact
