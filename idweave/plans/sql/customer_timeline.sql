SELECT unified_customer_id,
       row_number() OVER (PARTITION BY unified_customer_id ORDER BY occurred_at, entry_type, entry_id NULLS FIRST, detail NULLS FIRST) AS position,
       occurred_at, entry_type, entry_id, detail
FROM (
    SELECT unified_customer_id, event_timestamp AS occurred_at, 'event' AS entry_type, event_id AS entry_id, event_type AS detail
    FROM events_latest_identity
    UNION ALL
    SELECT unified_customer_id, order_timestamp, 'order', order_id, CAST(order_amount AS VARCHAR) FROM orders_latest_identity
    UNION ALL
    SELECT c.unified_customer_id, s.effective_from, 'swap', s.old_user_id, s.new_user_id
    FROM swap_edges s JOIN identity_current c ON c.user_id = s.old_user_id
) WHERE unified_customer_id IS NOT NULL AND occurred_at IS NOT NULL
