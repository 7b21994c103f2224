SELECT id AS accident_id, start_date, record_timestamp AS published_at, total_population, median_age
FROM accidents a
SEMI JOIN releases known ON a.city = known.city AND a.state = known.state_code
LEFT JOIN releases r ON a.city = r.city AND a.state = r.state_code AND r.record_timestamp <= start_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_timestamp DESC, recordid) = 1
