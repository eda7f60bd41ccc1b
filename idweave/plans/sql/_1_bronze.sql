bronze_user_events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp DESC NULLS FIRST,
            event_type DESC NULLS FIRST, user_id DESC NULLS FIRST, device_id DESC NULLS FIRST,
            session_id DESC NULLS FIRST, product_id DESC NULLS FIRST, event_timestamp DESC NULLS FIRST,
            source_file DESC NULLS FIRST) AS rn
        FROM (SELECT event_id, lower(trim(event_type, ' ')) AS event_type, user_id, device_id, session_id,
                     product_id, event_timestamp, ingestion_timestamp, source_file
              FROM raw_user_events WHERE event_id IS NOT NULL))
    WHERE rn = 1
),
bronze_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS FIRST,
            user_id DESC NULLS FIRST, order_amount DESC NULLS FIRST, order_status DESC NULLS FIRST,
            order_timestamp DESC NULLS FIRST, order_priority DESC NULLS FIRST, source_file DESC NULLS FIRST) AS rn
        FROM (SELECT order_id, user_id,
                     CAST(round(CAST(order_amount AS DECIMAL(38, 12))) AS BIGINT) AS order_amount,
                     trim(order_status, ' ') AS order_status, order_timestamp,
                     trim(order_priority, ' ') AS order_priority, ingestion_timestamp, source_file
              FROM raw_orders WHERE order_id IS NOT NULL))
    WHERE rn = 1
),
bronze_identity_map AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY old_user_id, new_user_id ORDER BY ingestion_timestamp DESC NULLS FIRST,
            effective_from DESC NULLS FIRST, source_file DESC NULLS FIRST) AS rn
        FROM raw_identity_map WHERE old_user_id IS NOT NULL AND new_user_id IS NOT NULL)
    WHERE rn = 1
),
