SELECT * FROM bronze_orders
