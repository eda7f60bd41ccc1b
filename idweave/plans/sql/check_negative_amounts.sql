SELECT order_id, user_id, order_amount FROM bronze_orders WHERE order_amount < 0
