swap_edges AS (
    SELECT old_user_id, new_user_id, effective_from FROM bronze_identity_map WHERE old_user_id <> new_user_id
),
identity_chain AS (
    SELECT old_user_id, new_user_id, effective_from, 1 AS hops, [old_user_id, new_user_id] AS visited
    FROM swap_edges
    UNION ALL
    SELECT c.old_user_id, e.new_user_id, e.effective_from, c.hops + 1, list_append(c.visited, e.new_user_id)
    FROM identity_chain c JOIN swap_edges e ON c.new_user_id = e.old_user_id
    WHERE NOT list_contains(c.visited, e.new_user_id)
),
latest_reachable AS (
    SELECT old_user_id AS user_id, new_user_id AS unified_customer_id, effective_from, hops FROM (
        SELECT *, row_number() OVER (PARTITION BY old_user_id ORDER BY effective_from DESC NULLS FIRST,
                                     hops DESC, new_user_id DESC) AS rn
        FROM identity_chain) WHERE rn = 1
),
terminal_identities AS (
    SELECT new_user_id AS user_id, new_user_id AS unified_customer_id,
           CASE WHEN bool_or(effective_from IS NULL) THEN NULL ELSE max(effective_from) END AS effective_from
    FROM swap_edges
    WHERE new_user_id NOT IN (SELECT old_user_id FROM swap_edges)
    GROUP BY new_user_id
),
user_universe AS (
    SELECT user_id FROM customer_base WHERE user_id IS NOT NULL
    UNION
    SELECT new_user_id FROM bronze_identity_map
),
identity_current AS (
    SELECT u.user_id, coalesce(m.unified_customer_id, u.user_id) AS unified_customer_id,
           coalesce(m.effective_from, TIMESTAMP '2024-01-01 00:00:00') AS effective_from,
           coalesce(m.hops, 0) AS hops
    FROM (SELECT user_id FROM customer_base WHERE user_id IS NOT NULL UNION SELECT new_user_id FROM swap_edges) u
    LEFT JOIN (SELECT * FROM latest_reachable
               UNION ALL SELECT user_id, unified_customer_id, effective_from, 0 FROM terminal_identities) m
      ON u.user_id = m.user_id
),
