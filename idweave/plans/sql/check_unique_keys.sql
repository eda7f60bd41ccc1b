SELECT 'raw_orders' AS table_name, order_id AS key_value, count(*) AS occurrences FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'raw_user_events', event_id, count(*) FROM raw_user_events WHERE event_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
