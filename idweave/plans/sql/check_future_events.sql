SELECT event_id, user_id, event_timestamp FROM bronze_user_events WHERE event_timestamp > TIMESTAMP '2024-07-01 06:00:00'
