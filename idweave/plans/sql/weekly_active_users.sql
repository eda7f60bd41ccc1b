SELECT date_trunc('week', event_timestamp) AS week_start, count(DISTINCT unified_customer_id) AS wau_unique,
       count(DISTINCT user_id) AS wau
FROM events_point_in_time WHERE event_timestamp IS NOT NULL GROUP BY 1
