SELECT unified_customer_id, min(event_timestamp) AS first_event_at,
       date_trunc('month', min(event_timestamp)) AS cohort_month
FROM events_point_in_time WHERE unified_customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1
