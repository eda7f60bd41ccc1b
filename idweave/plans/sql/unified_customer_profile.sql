SELECT i.unified_customer_id, i.known_ids, coalesce(v.total_orders, 0) AS total_orders, v.total_revenue,
  v.value_segment, v.frequency_segment, coalesce(e.events, 0) AS events, e.first_event_at, e.last_event_at, coalesce(e.devices, 0) AS devices
FROM (SELECT unified_customer_id, count(*) AS known_ids FROM identity_current WHERE unified_customer_id IS NOT NULL GROUP BY 1) i
LEFT JOIN customer_value_metrics v USING (unified_customer_id)
LEFT JOIN (SELECT unified_customer_id, count(*) AS events, min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
                  count(DISTINCT device_id) AS devices FROM events_latest_identity GROUP BY 1) e USING (unified_customer_id)
