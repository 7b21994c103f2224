SELECT id AS accident_id, year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month",
       start_date AS start_time, severity, a.city AS city_name, state_code, condition
FROM accident_rows a
JOIN (SELECT city, state_code FROM releases EXCEPT SELECT city, state_code FROM census) c
  ON a.city = c.city AND a.state = c.state_code
