SELECT date_trunc('month', event_timestamp) AS activity_month,
       count(DISTINCT unified_customer_id) AS mau_unique, count(DISTINCT user_id) AS mau
FROM events_point_in_time WHERE event_timestamp IS NOT NULL GROUP BY 1
