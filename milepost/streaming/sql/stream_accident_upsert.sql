SELECT id AS accident_id, update_id, received_at, severity, start_time, end_time, city, state, description,
       n_versions, first_received_at
FROM latest
JOIN (SELECT id, count(*) AS n_versions, min(received_at) AS first_received_at FROM deliveries GROUP BY id) USING (id)
