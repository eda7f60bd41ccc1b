SELECT e.event_id, e.unified_customer_id, e.event_timestamp, c.cohort_month,
  CAST(date_diff('month', c.cohort_month, date_trunc('month', e.event_timestamp)) AS INTEGER) AS month_num
FROM events_point_in_time e JOIN cohorts c USING (unified_customer_id) WHERE e.event_timestamp IS NOT NULL
