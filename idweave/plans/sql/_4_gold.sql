customer_metrics AS (
    SELECT unified_customer_id, count(*) AS total_orders, CAST(sum(order_amount) AS BIGINT) AS total_revenue,
           min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
           CAST(date_diff('day', CAST(min(order_timestamp) AS DATE), CAST(max(order_timestamp) AS DATE)) AS INTEGER)
               AS customer_lifecycle_days,
           CAST(date_diff('day', CAST(max(order_timestamp) AS DATE), DATE '2024-07-01') AS INTEGER)
               AS days_since_last_order
    FROM orders_latest_identity GROUP BY unified_customer_id
),
customer_value_metrics AS (
    SELECT unified_customer_id, total_orders, total_revenue,
           CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue AS HUGEINT)) * 100 + total_orders) // (2 * total_orders)) AS DOUBLE) / 100 AS avg_order_value,
           customer_lifecycle_days AS customer_lifetime_in_days,
           CASE WHEN total_orders > 1 THEN 1 ELSE 0 END AS is_repeat_customer,
           CASE WHEN total_revenue > 1000 THEN 'High Value' WHEN total_revenue >= 500 THEN 'Mid Value'
                ELSE 'Low Value' END AS value_segment,
           CASE WHEN total_orders = 1 THEN 'One Timer' WHEN total_orders <= 3 THEN 'Repeat' ELSE 'Loyal' END
               AS frequency_segment
    FROM customer_metrics
),
activity_months AS (
    SELECT DISTINCT unified_customer_id, date_trunc('month', event_timestamp) AS m
    FROM events_point_in_time WHERE unified_customer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
cohorts AS (SELECT unified_customer_id, min(m) AS cohort_month FROM activity_months GROUP BY 1),
cohort_retention AS (
    SELECT a.cohort_month, a.month_num, a.active_user_count, s.cohort_size,
           CAST((2 * CAST(a.active_user_count AS HUGEINT) * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 1000 AS retention_percent
    FROM (SELECT c.cohort_month,
                 CAST(date_diff('month', c.cohort_month, m.m) AS INTEGER) AS month_num,
                 count(*) AS active_user_count
          FROM activity_months m JOIN cohorts c USING (unified_customer_id) GROUP BY 1, 2) a
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1) s USING (cohort_month)
),
