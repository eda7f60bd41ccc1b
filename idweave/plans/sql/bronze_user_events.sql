SELECT * FROM bronze_user_events
