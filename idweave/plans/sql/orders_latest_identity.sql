SELECT * FROM orders_latest_identity
