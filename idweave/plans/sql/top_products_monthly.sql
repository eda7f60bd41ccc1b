SELECT month, CAST(rank AS INTEGER) AS rank, product_id, purchases FROM (
  SELECT date_trunc('month', event_timestamp) AS month, product_id, count(*) AS purchases,
         row_number() OVER (PARTITION BY date_trunc('month', event_timestamp) ORDER BY count(*) DESC, product_id) AS rank
  FROM bronze_user_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY 1, 2) WHERE rank <= 10
