SELECT * EXCLUDE (city_id) FROM cities
