SELECT CAST(d.day AS DATE) AS day, count(DISTINCT a.unified_customer_id) AS active_28d
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS day) d
LEFT JOIN (SELECT DISTINCT unified_customer_id, CAST(event_timestamp AS DATE) AS day FROM events_point_in_time
           WHERE unified_customer_id IS NOT NULL AND event_timestamp IS NOT NULL) a
  ON a.day BETWEEN CAST(d.day AS DATE) - 27 AND CAST(d.day AS DATE)
GROUP BY 1
