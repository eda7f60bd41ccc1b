SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL ELSE
         CAST((2 * CAST(count(*) FILTER (WHERE event_type = 'purchase') AS HUGEINT) * 10000 + count(*) FILTER (WHERE event_type = 'view'))
              // (2 * count(*) FILTER (WHERE event_type = 'view')) AS DOUBLE) / 10000 END AS view_to_purchase
FROM bronze_user_events WHERE product_id IS NOT NULL GROUP BY 1
