WITH months AS (SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)) AS month),
totals AS (
    SELECT month, unified_customer_id, sum(coalesce(order_amount, 0)) AS after,
           sum(coalesce(order_amount, 0)) FILTER (order_timestamp < month) AS before
    FROM months JOIN orders_latest_identity ON order_timestamp < month + INTERVAL 1 MONTH
    WHERE unified_customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT month,
       CASE WHEN before IS NULL THEN 'New' WHEN before > 1000 THEN 'High Value' WHEN before >= 500 THEN 'Mid Value' ELSE 'Low Value' END AS from_segment,
       CASE WHEN after > 1000 THEN 'High Value' WHEN after >= 500 THEN 'Mid Value' ELSE 'Low Value' END AS to_segment,
       count(*) AS customers
FROM totals GROUP BY 1, 2, 3
