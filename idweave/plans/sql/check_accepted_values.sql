SELECT 'bronze_user_events' AS table_name, event_id AS row_key, event_type AS bad_value FROM bronze_user_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('purchase', 'view', 'add_to_cart', 'click', 'VIEW', 'View', 'Purchase', 'PURCHASE', 'ADD_TO_CART', 'Add_To_Cart')
UNION ALL
SELECT 'bronze_orders', order_id, order_status FROM bronze_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('F', 'O', 'P', 'f', 'o', 'p')
