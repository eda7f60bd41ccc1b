SELECT * FROM orders_point_in_time
