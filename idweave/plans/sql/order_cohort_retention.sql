WITH om AS (SELECT DISTINCT unified_customer_id, date_trunc('month', order_timestamp) AS m
  FROM orders_latest_identity WHERE unified_customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
oc AS (SELECT unified_customer_id, min(m) AS cohort_month FROM om GROUP BY 1),
os AS (SELECT cohort_month, count(*) AS cohort_size FROM oc GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, om.m) AS INTEGER) AS month_num, count(*) AS active_user_count,
       any_value(os.cohort_size) AS cohort_size,
       CAST((2 * CAST(count(*) AS HUGEINT) * 1000 + any_value(os.cohort_size)) // (2 * any_value(os.cohort_size)) AS DOUBLE) / 1000 AS retention_percent
FROM om JOIN oc c USING (unified_customer_id) JOIN os USING (cohort_month) GROUP BY 1, 2
