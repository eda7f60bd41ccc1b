SELECT CAST(event_timestamp AS DATE) AS event_date,
  count(DISTINCT CASE WHEN event_type = 'view' THEN unified_customer_id END) AS viewers,
  count(DISTINCT CASE WHEN event_type = 'click' THEN unified_customer_id END) AS clickers,
  count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN unified_customer_id END) AS carters,
  count(DISTINCT CASE WHEN event_type = 'purchase' THEN unified_customer_id END) AS buyers
FROM events_point_in_time WHERE unified_customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
