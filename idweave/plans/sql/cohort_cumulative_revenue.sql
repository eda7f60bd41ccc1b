SELECT g.cohort_month, CAST(g.month_num AS INTEGER) AS month_num, g.cohort_size,
  CAST(sum(coalesce(r.rev, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month_num) AS BIGINT) AS cumulative_revenue,
  CAST(sign(sum(coalesce(r.rev, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month_num))
       * ((2 * abs(CAST(sum(coalesce(r.rev, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month_num) AS HUGEINT)) * 100 + g.cohort_size)
          // (2 * g.cohort_size)) AS DOUBLE) / 100 AS revenue_per_customer
FROM (SELECT s.cohort_month, s.cohort_size, unnest(range(0, date_diff('month', s.cohort_month, TIMESTAMP '2024-06-01') + 1)) AS month_num
      FROM (SELECT cohort_month, count(*) AS cohort_size FROM (
              SELECT unified_customer_id, min(date_trunc('month', order_timestamp)) AS cohort_month FROM orders_latest_identity
              WHERE unified_customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1) GROUP BY 1) s) g
LEFT JOIN (SELECT c.cohort_month, date_diff('month', c.cohort_month, date_trunc('month', o.order_timestamp)) AS month_num,
                  sum(coalesce(o.order_amount, 0)) AS rev
           FROM orders_latest_identity o JOIN (
              SELECT unified_customer_id, min(date_trunc('month', order_timestamp)) AS cohort_month FROM orders_latest_identity
              WHERE unified_customer_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1) c USING (unified_customer_id)
           WHERE o.order_timestamp IS NOT NULL GROUP BY 1, 2) r
  ON g.cohort_month = r.cohort_month AND g.month_num = r.month_num
