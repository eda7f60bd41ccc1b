runs AS (
    SELECT row_number() OVER (ORDER BY started_at, run_id) AS run, started_at
    FROM refresh_runs WHERE state = 'success'
),
run_edges AS (
    SELECT run, old_user_id, new_user_id, effective_from FROM (
        SELECT r.run, m.*, row_number() OVER (PARTITION BY r.run, m.old_user_id, m.new_user_id
            ORDER BY m.ingestion_timestamp DESC NULLS FIRST, m.effective_from DESC NULLS FIRST,
                     m.source_file DESC NULLS FIRST) AS rn
        FROM runs r JOIN raw_identity_map m ON m.ingestion_timestamp <= r.started_at
        WHERE m.old_user_id IS NOT NULL AND m.new_user_id IS NOT NULL)
    WHERE rn = 1
),
run_swaps AS (SELECT * FROM run_edges WHERE old_user_id <> new_user_id),
run_paths AS (
    SELECT run, old_user_id, new_user_id, effective_from, 1 AS hops, [old_user_id, new_user_id] AS visited
    FROM run_swaps
    UNION ALL
    SELECT p.run, p.old_user_id, e.new_user_id, e.effective_from, p.hops + 1, list_append(p.visited, e.new_user_id)
    FROM run_paths p JOIN run_swaps e ON p.run = e.run AND p.new_user_id = e.old_user_id
    WHERE NOT list_contains(p.visited, e.new_user_id)
),
run_mapping AS (
    SELECT run, old_user_id AS user_id, new_user_id AS unified_customer_id, effective_from FROM (
        SELECT *, row_number() OVER (PARTITION BY run, old_user_id ORDER BY effective_from DESC NULLS FIRST,
                                     hops DESC, new_user_id DESC) AS rn FROM run_paths) WHERE rn = 1
    UNION ALL
    SELECT run, new_user_id, new_user_id,
           CASE WHEN bool_or(effective_from IS NULL) THEN NULL ELSE max(effective_from) END
    FROM run_swaps s
    WHERE NOT EXISTS (SELECT 1 FROM run_swaps o WHERE o.run = s.run AND o.old_user_id = s.new_user_id)
    GROUP BY run, new_user_id
),
run_current AS (
    SELECT u.run, u.user_id, coalesce(m.unified_customer_id, u.user_id) AS unified_customer_id,
           coalesce(m.effective_from, TIMESTAMP '2024-01-01 00:00:00') AS effective_from
    FROM (SELECT r.run, c.user_id FROM runs r, (SELECT DISTINCT user_id FROM customer_base WHERE user_id IS NOT NULL) c
          UNION SELECT run, new_user_id FROM run_swaps) u
    LEFT JOIN run_mapping m ON u.run = m.run AND u.user_id = m.user_id
),
identity_history AS (
    SELECT user_id, unified_customer_id, effective_from, effective_from AS valid_from,
           lead(effective_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to
    FROM (SELECT *, max(effective_from) OVER (PARTITION BY user_id ORDER BY run
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
          FROM run_current)
    WHERE prior IS NULL OR effective_from > prior
),
identity_history_by_value AS (
    SELECT user_id, unified_customer_id, effective_from, started_at AS valid_from,
           lead(started_at) OVER (PARTITION BY user_id ORDER BY run) AS valid_to
    FROM (SELECT c.*, r.started_at,
                 lag(c.unified_customer_id) OVER (PARTITION BY c.user_id ORDER BY c.run) AS prev,
                 row_number() OVER (PARTITION BY c.user_id ORDER BY c.run) AS k
          FROM run_current c JOIN runs r USING (run))
    WHERE k = 1 OR unified_customer_id IS DISTINCT FROM prev
),
events_latest_identity AS (
    SELECT e.*, c.unified_customer_id
    FROM bronze_user_events e LEFT JOIN identity_current c ON e.user_id = c.user_id
),
events_point_in_time AS (
    SELECT e.*, coalesce(h.unified_customer_id, c.unified_customer_id) AS unified_customer_id
    FROM bronze_user_events e
    LEFT JOIN identity_history h ON e.user_id = h.user_id AND h.valid_from <= e.event_timestamp
                                 AND (h.valid_to IS NULL OR e.event_timestamp < h.valid_to)
    LEFT JOIN identity_current c ON e.user_id = c.user_id
),
orders_latest_identity AS (
    SELECT o.order_id, o.user_id, o.order_amount, o.order_timestamp, c.unified_customer_id
    FROM bronze_orders o LEFT JOIN identity_current c ON o.user_id = c.user_id
),
orders_point_in_time AS (
    SELECT o.order_id, o.user_id, o.order_amount, o.order_timestamp, h.unified_customer_id
    FROM bronze_orders o
    LEFT JOIN identity_history h ON o.user_id = h.user_id AND h.valid_from <= o.order_timestamp
                                 AND (h.valid_to IS NULL OR o.order_timestamp < h.valid_to)
),
