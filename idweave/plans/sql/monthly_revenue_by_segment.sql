SELECT date_trunc('month', o.order_timestamp) AS order_month, v.value_segment, count(*) AS orders,
       CAST(sum(o.order_amount) AS BIGINT) AS revenue
FROM orders_latest_identity o LEFT JOIN customer_value_metrics v
  ON o.unified_customer_id IS NOT DISTINCT FROM v.unified_customer_id
WHERE o.order_timestamp IS NOT NULL GROUP BY 1, 2
