SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end, CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase
FROM bronze_user_events WHERE session_id IS NOT NULL GROUP BY 1
