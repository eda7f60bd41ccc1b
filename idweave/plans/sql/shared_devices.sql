SELECT device_id, count(DISTINCT unified_customer_id) AS customers, count(*) AS events
FROM events_latest_identity WHERE device_id IS NOT NULL AND unified_customer_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT unified_customer_id) >= 2
