WITH links AS (
    SELECT trim(old_user_id, ' ') AS a, trim(new_user_id, ' ') AS b FROM raw_identity_map
    UNION SELECT trim(new_user_id, ' '), trim(old_user_id, ' ') FROM raw_identity_map
),
active AS (
    SELECT trim(user_id, ' ') AS id FROM (SELECT user_id, event_timestamp AS seen FROM raw_user_events UNION ALL SELECT user_id, order_timestamp FROM raw_orders)
    WHERE seen > TIMESTAMP '2024-07-01 06:00:00' - INTERVAL 90 DAY AND seen <= TIMESTAMP '2024-07-01 06:00:00' AND user_id IS NOT NULL
    UNION
    SELECT b FROM active JOIN links ON a = id WHERE b IS NOT NULL
),
named AS (
    SELECT 'raw_user_events' AS table_name, user_id AS id FROM raw_user_events
    UNION ALL SELECT 'raw_orders', user_id FROM raw_orders
    UNION ALL SELECT 'raw_identity_map', coalesce(old_user_id, new_user_id) FROM raw_identity_map
    UNION ALL SELECT 'customer_base', user_id FROM customer_base
),
judged AS (SELECT table_name, id IS NOT NULL AND trim(id, ' ') NOT IN (SELECT id FROM active) AS gone FROM named)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM judged GROUP BY 1
