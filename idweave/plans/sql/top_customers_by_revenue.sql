SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, unified_customer_id) AS INTEGER) AS rank,
       unified_customer_id, total_revenue, total_orders
FROM customer_metrics WHERE unified_customer_id IS NOT NULL AND total_revenue IS NOT NULL
ORDER BY rank LIMIT 100
