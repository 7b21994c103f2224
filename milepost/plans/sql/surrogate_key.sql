SELECT city_id, city_name, state_code FROM cities
