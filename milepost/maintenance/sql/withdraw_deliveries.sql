WITH withdrawn AS (
    SELECT update_id FROM deliveries WHERE received_at >= '2020-02-10 07:00' AND received_at < '2020-02-17 07:00'
),
remaining AS (
    SELECT * FROM (SELECT * FROM deliveries ANTI JOIN withdrawn USING (update_id) UNION ALL BY NAME FROM accidents)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, update_id DESC) = 1
),
new_fact AS (
    SELECT r.*, city_name, state_code FROM remaining r JOIN cities c ON r.city = city_name AND r.state = state_code
)
SELECT coalesce(a.id, b.id) AS accident_id,
       CASE WHEN a.id IS NULL THEN 'removed' WHEN b.id IS NULL THEN 'restored'
            WHEN a.id IN (SELECT id FROM latest SEMI JOIN withdrawn USING (update_id)) THEN 'reverted'
            ELSE 'kept' END AS change,
       year(start_date)::INTEGER AS "year", month(start_date)::INTEGER AS "month", start_date AS start_time,
       severity, distance, description, city_name, state_code, condition
FROM new_fact a FULL JOIN (SELECT DISTINCT id FROM next_fact) b ON a.id = b.id
