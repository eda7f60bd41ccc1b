SELECT m.unified_customer_id, m.mapped_ids, coalesce(e.active_ids, 0) AS active_ids,
  coalesce(e.events, 0) AS events, coalesce(o.orders, 0) AS orders, CAST(coalesce(o.revenue, 0) AS BIGINT) AS revenue
FROM (SELECT unified_customer_id, count(*) AS mapped_ids FROM identity_current GROUP BY 1 HAVING count(*) >= 2) m
LEFT JOIN (SELECT unified_customer_id, count(DISTINCT user_id) AS active_ids, count(*) AS events FROM events_latest_identity GROUP BY 1) e USING (unified_customer_id)
LEFT JOIN (SELECT unified_customer_id, count(*) AS orders, sum(order_amount) AS revenue FROM orders_latest_identity GROUP BY 1) o USING (unified_customer_id)
