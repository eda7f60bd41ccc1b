WITH s AS (
  SELECT old_user_id, new_user_id, effective_from FROM (
    SELECT *, row_number() OVER (PARTITION BY old_user_id ORDER BY effective_from DESC, new_user_id DESC) AS rn
    FROM bronze_identity_map WHERE effective_from IS NOT NULL AND old_user_id <> new_user_id) WHERE rn = 1)
SELECT e.event_id, e.user_id, e.event_timestamp,
       CASE WHEN s.new_user_id IS NOT NULL AND e.event_timestamp >= s.effective_from THEN s.new_user_id ELSE e.user_id END
         AS rewritten_user_id
FROM bronze_user_events e LEFT JOIN s ON e.user_id = s.old_user_id
