SELECT 'raw_user_events' AS table_name, count(*) AS row_count FROM raw_user_events
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_identity_map', count(*) FROM raw_identity_map
