WITH RECURSIVE kept AS (
    SELECT id, state, city, street, started, ended FROM accidents
    WHERE started IS NOT NULL AND state || city || street IS NOT NULL
), parents AS MATERIALIZED (
    SELECT c.id, p.id AS parent_id
    FROM kept c
    LEFT JOIN kept p ON p.state = c.state AND p.city = c.city AND p.street = c.street
                    AND p.started < c.started AND p.started >= c.started - INTERVAL 2 HOURS AND p.ended >= c.started
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY p.started DESC, p.id) = 1
), chains(accident_id, parent_id, root_id, depth) AS (
    SELECT id, parent_id, id, 0 FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.id, p.parent_id, root_id, depth + 1 FROM chains c JOIN parents p ON p.parent_id = c.accident_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS cascade_size FROM chains
