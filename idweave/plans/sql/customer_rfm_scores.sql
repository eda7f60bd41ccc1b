SELECT unified_customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5.0 * r_below / n) AS INTEGER) AS r_score, CAST(1 + floor(5.0 * f_below / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5.0 * m_below / n) AS INTEGER) AS m_score,
  CAST(CAST(1 + floor(5.0 * r_below / n) AS INTEGER) AS VARCHAR) || CAST(CAST(1 + floor(5.0 * f_below / n) AS INTEGER) AS VARCHAR)
    || CAST(CAST(1 + floor(5.0 * m_below / n) AS INTEGER) AS VARCHAR) AS rfm
FROM (SELECT unified_customer_id, days_since_last_order AS recency_days, total_orders AS frequency, total_revenue AS monetary,
        rank() OVER (ORDER BY days_since_last_order DESC) - 1 AS r_below,
        rank() OVER (ORDER BY total_orders) - 1 AS f_below,
        rank() OVER (ORDER BY total_revenue) - 1 AS m_below,
        count(*) OVER () AS n
      FROM customer_metrics
      WHERE unified_customer_id IS NOT NULL AND days_since_last_order IS NOT NULL AND total_revenue IS NOT NULL)
