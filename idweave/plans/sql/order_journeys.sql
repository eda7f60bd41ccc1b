WITH placed AS (
    SELECT order_id, unified_customer_id, order_timestamp,
           lag(order_id) OVER w AS previous_order_id, lag(order_timestamp) OVER w AS previous_timestamp
    FROM orders_latest_identity WHERE unified_customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY unified_customer_id ORDER BY order_timestamp, order_id)
)
SELECT p.order_id, p.unified_customer_id, p.previous_order_id, count(e.event_id) AS events, count(DISTINCT e.session_id) AS sessions,
       count(DISTINCT e.product_id) FILTER (e.event_type = 'view') AS products_viewed, min(e.event_timestamp) AS journey_start
FROM placed p
LEFT JOIN events_latest_identity e ON e.unified_customer_id = p.unified_customer_id AND e.event_timestamp <= p.order_timestamp
                                  AND (p.previous_timestamp IS NULL OR e.event_timestamp > p.previous_timestamp)
GROUP BY 1, 2, 3
