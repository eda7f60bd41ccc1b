SELECT unified_customer_id, day AS reactivated_on, CAST(day - prev AS INTEGER) AS gap_days FROM (
  SELECT *, lag(day) OVER (PARTITION BY unified_customer_id ORDER BY day) AS prev FROM (
    SELECT DISTINCT unified_customer_id, CAST(event_timestamp AS DATE) AS day FROM events_point_in_time
    WHERE unified_customer_id IS NOT NULL AND event_timestamp IS NOT NULL))
WHERE day - prev >= 30
