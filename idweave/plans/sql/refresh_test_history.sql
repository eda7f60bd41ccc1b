WITH run_events AS (
    SELECT * FROM (
        SELECT r.run, r.started_at, e.*, row_number() OVER (PARTITION BY r.run, event_id ORDER BY ingestion_timestamp DESC NULLS FIRST,
            lower(trim(event_type, ' ')) DESC NULLS FIRST, user_id DESC NULLS FIRST, device_id DESC NULLS FIRST,
            session_id DESC NULLS FIRST, product_id DESC NULLS FIRST, event_timestamp DESC NULLS FIRST, source_file DESC NULLS FIRST) AS rn
        FROM runs r JOIN raw_user_events e ON e.ingestion_timestamp <= r.started_at WHERE event_id IS NOT NULL) WHERE rn = 1
),
run_orders AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run, order_id ORDER BY ingestion_timestamp DESC NULLS FIRST, user_id DESC NULLS FIRST,
            whole DESC NULLS FIRST, trim(order_status, ' ') DESC NULLS FIRST) AS rn
        FROM (SELECT r.run, o.*, CAST(round(CAST(order_amount AS DECIMAL(38, 12))) AS BIGINT) AS whole
              FROM runs r JOIN raw_orders o ON o.ingestion_timestamp <= r.started_at WHERE order_id IS NOT NULL)) WHERE rn = 1
),
known AS (
    SELECT run, user_id FROM runs, customer_base WHERE user_id IS NOT NULL
    UNION SELECT run, new_user_id FROM run_edges
),
failing AS (
    SELECT run, unnest([
        CASE WHEN user_id IS NULL THEN 'bronze_user_events.not_null.user_id' END,
        CASE WHEN product_id IS NULL THEN 'bronze_user_events.not_null.product_id' END,
        CASE WHEN event_type IS NULL THEN 'bronze_user_events.not_null.event_type' END,
        CASE WHEN event_timestamp IS NULL THEN 'bronze_user_events.not_null.event_timestamp' END,
        CASE WHEN lower(trim(event_type, ' ')) NOT IN ('purchase', 'view', 'add_to_cart', 'click') THEN 'bronze_user_events.accepted_values.event_type' END,
        CASE WHEN event_timestamp > started_at THEN 'bronze_user_events.expression_is_true.event_timestamp' END]) AS test_name
    FROM run_events
    UNION ALL SELECT run, 'unknown_event_users' FROM run_events e WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.run = e.run AND k.user_id = e.user_id)
    UNION ALL SELECT run, 'unresolved_events' FROM run_events e WHERE NOT EXISTS (SELECT 1 FROM run_current c WHERE c.run = e.run AND c.user_id = e.user_id)
    UNION ALL SELECT run, unnest([
        CASE WHEN user_id IS NULL THEN 'bronze_orders.not_null.user_id' END,
        CASE WHEN whole IS NULL THEN 'bronze_orders.not_null.order_amount' END,
        CASE WHEN trim(order_status, ' ') NOT IN ('F', 'O', 'P', 'f', 'o', 'p') THEN 'bronze_orders.accepted_values.order_status' END,
        CASE WHEN whole < 0 THEN 'bronze_orders.expression_is_true.order_amount' END]) FROM run_orders
    UNION ALL SELECT run, 'bronze_identity_map.not_null.effective_from' FROM run_edges WHERE effective_from IS NULL
    UNION ALL SELECT run, 'self_identity_mappings' FROM run_edges WHERE old_user_id = new_user_id
    UNION ALL SELECT run, 'conflicting_identity_mappings' FROM run_edges GROUP BY run, old_user_id HAVING count(DISTINCT new_user_id) > 1
),
tests AS (SELECT unnest([
    'bronze_user_events.not_null.event_id', 'bronze_user_events.not_null.user_id', 'bronze_user_events.not_null.product_id',
    'bronze_user_events.not_null.event_type', 'bronze_user_events.not_null.event_timestamp', 'bronze_user_events.unique.event_id',
    'bronze_user_events.accepted_values.event_type', 'bronze_user_events.expression_is_true.event_timestamp',
    'bronze_orders.not_null.order_id', 'bronze_orders.not_null.user_id', 'bronze_orders.not_null.order_amount', 'bronze_orders.unique.order_id',
    'bronze_orders.accepted_values.order_status', 'bronze_orders.expression_is_true.order_amount',
    'bronze_identity_map.not_null.old_user_id', 'bronze_identity_map.not_null.new_user_id', 'bronze_identity_map.not_null.effective_from',
    'duplicate_event_ids', 'conflicting_identity_mappings', 'self_identity_mappings', 'multiple_open_versions', 'unknown_event_users',
    'unresolved_events']) AS test_name),
counted AS (
    SELECT n.run, n.run_id, t.test_name, count(f.run) AS failures
    FROM (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS run FROM refresh_runs WHERE state = 'success') n
    CROSS JOIN tests t LEFT JOIN failing f ON f.run = n.run AND f.test_name = t.test_name
    GROUP BY 1, 2, 3
),
series AS (SELECT *, count(*) FILTER (failures = 0) OVER (PARTITION BY test_name ORDER BY run) AS passed FROM counted)
SELECT run_id, test_name, failures,
       CASE WHEN failures > 0 THEN first_value(run_id) OVER (PARTITION BY test_name, passed, failures = 0 ORDER BY run) END AS failing_since
FROM series
