SELECT * FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN order_amount IS NULL THEN 'null_order_amount' END,
    CASE WHEN round(CAST(order_amount AS DECIMAL(38, 12))) < 0 THEN 'negative_amount' END,
    CASE WHEN trim(order_status, ' ') NOT IN ('F', 'O', 'P', 'f', 'o', 'p') THEN 'bad_status' END], lambda x: x IS NOT NULL)) AS reasons
  FROM raw_orders) WHERE len(reasons) > 0
