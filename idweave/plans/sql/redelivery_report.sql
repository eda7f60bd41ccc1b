SELECT 'raw_user_events' AS source_name, count(*) AS keys, count(*) FILTER (WHERE n > 1) AS redelivered_keys,
  count(*) FILTER (WHERE p > 1) AS changed_keys, CAST(sum(n - d) AS BIGINT) AS exact_copy_rows FROM (
  SELECT event_id, count(*) AS n, count(DISTINCT (event_type, user_id, device_id, session_id, product_id, event_timestamp)) AS p,
         count(DISTINCT (event_type, user_id, device_id, session_id, product_id, event_timestamp, ingestion_timestamp, source_file)) AS d
  FROM raw_user_events WHERE event_id IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'raw_orders', count(*), count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE p > 1), CAST(sum(n - d) AS BIGINT) FROM (
  SELECT order_id, count(*) AS n, count(DISTINCT (user_id, order_amount, order_status, order_timestamp, order_priority)) AS p,
         count(DISTINCT (user_id, order_amount, order_status, order_timestamp, order_priority, ingestion_timestamp, source_file)) AS d
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'raw_identity_map', count(*), count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE p > 1), CAST(sum(n - d) AS BIGINT) FROM (
  SELECT old_user_id, new_user_id, count(*) AS n, count(DISTINCT effective_from) + max(CASE WHEN effective_from IS NULL THEN 1 ELSE 0 END) AS p,
         count(DISTINCT (effective_from, ingestion_timestamp, source_file)) AS d
  FROM raw_identity_map WHERE old_user_id IS NOT NULL AND new_user_id IS NOT NULL GROUP BY 1, 2)
