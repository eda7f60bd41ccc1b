SELECT 'bronze_user_events' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT 'event_id' c, count(*) FILTER (WHERE event_id IS NULL) n FROM bronze_user_events
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM bronze_user_events
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM bronze_user_events
  UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM bronze_user_events
  UNION ALL SELECT 'event_timestamp', count(*) FILTER (WHERE event_timestamp IS NULL) FROM bronze_user_events)
UNION ALL SELECT 'bronze_orders', c, n FROM (
  SELECT 'order_id' c, count(*) FILTER (WHERE order_id IS NULL) n FROM bronze_orders
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM bronze_orders
  UNION ALL SELECT 'order_amount', count(*) FILTER (WHERE order_amount IS NULL) FROM bronze_orders)
UNION ALL SELECT 'bronze_identity_map', c, n FROM (
  SELECT 'old_user_id' c, count(*) FILTER (WHERE old_user_id IS NULL) n FROM bronze_identity_map
  UNION ALL SELECT 'new_user_id', count(*) FILTER (WHERE new_user_id IS NULL) FROM bronze_identity_map
  UNION ALL SELECT 'effective_from', count(*) FILTER (WHERE effective_from IS NULL) FROM bronze_identity_map)
