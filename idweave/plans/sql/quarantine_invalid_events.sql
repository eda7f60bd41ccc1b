SELECT * FROM (
  SELECT e.*, list_sort(list_filter([
    CASE WHEN event_id IS NULL THEN 'null_event_id' END,
    CASE WHEN user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN product_id IS NULL THEN 'null_product_id' END,
    CASE WHEN event_type IS NULL THEN 'null_event_type' END,
    CASE WHEN lower(trim(event_type, ' ')) NOT IN ('view', 'click', 'add_to_cart', 'purchase') THEN 'bad_event_type' END,
    CASE WHEN event_timestamp IS NULL THEN 'null_event_timestamp' END,
    CASE WHEN event_timestamp > TIMESTAMP '2024-07-01 06:00:00' THEN 'future_event' END,
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM customer_base WHERE user_id IS NOT NULL)
              AND user_id NOT IN (SELECT new_user_id FROM raw_identity_map WHERE new_user_id IS NOT NULL)
         THEN 'unknown_user' END], lambda x: x IS NOT NULL)) AS reasons
  FROM raw_user_events e) WHERE len(reasons) > 0
