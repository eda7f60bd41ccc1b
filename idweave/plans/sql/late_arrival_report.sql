SELECT source_name, load_date, count(*) AS rows, count(*) FILTER (WHERE lag > 172800) AS late_rows,
  max(lag) AS max_lag_seconds FROM (
  SELECT 'raw_user_events' AS source_name, CAST(ingestion_timestamp AS DATE) AS load_date,
         CAST(floor((epoch_us(ingestion_timestamp) - epoch_us(event_timestamp)) / 1e6) AS BIGINT) AS lag FROM raw_user_events
  UNION ALL SELECT 'raw_orders', CAST(ingestion_timestamp AS DATE),
         CAST(floor((epoch_us(ingestion_timestamp) - epoch_us(order_timestamp)) / 1e6) AS BIGINT) FROM raw_orders
  UNION ALL SELECT 'raw_identity_map', CAST(ingestion_timestamp AS DATE),
         CAST(floor((epoch_us(ingestion_timestamp) - epoch_us(effective_from)) / 1e6) AS BIGINT) FROM raw_identity_map)
GROUP BY 1, 2
