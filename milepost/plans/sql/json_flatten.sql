SELECT recordid, record_timestamp, city AS city_name, state, state_code, total_population, number_of_veterans,
       average_household_size, median_age
FROM census
