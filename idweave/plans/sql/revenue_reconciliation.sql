WITH delivered AS (
    SELECT *, coalesce(CAST(round(CAST(order_amount AS DECIMAL(38, 12)), 2) AS DECIMAL(28, 2)), 0) AS cents,
           coalesce(CAST(round(CAST(order_amount AS DECIMAL(38, 12))) AS BIGINT), 0) AS whole,
           order_id IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC NULLS FIRST,
               user_id DESC NULLS FIRST, CAST(round(CAST(order_amount AS DECIMAL(38, 12))) AS BIGINT) DESC NULLS FIRST,
               trim(order_status, ' ') DESC NULLS FIRST, order_timestamp DESC NULLS FIRST, trim(order_priority, ' ') DESC NULLS FIRST,
               source_file DESC NULLS FIRST, CAST(order_amount AS DECIMAL(38, 12)) DESC NULLS FIRST) = 1 AS kept
    FROM raw_orders
)
SELECT CAST(order_timestamp AS DATE) AS order_date, sum(cents) AS delivered_amount,
       coalesce(sum(cents) FILTER (order_id IS NULL), 0) AS no_key_amount,
       coalesce(sum(cents) FILTER (order_id IS NOT NULL AND NOT kept), 0) AS superseded_amount,
       coalesce(sum(whole - cents) FILTER (kept), 0) AS rounding_amount,
       coalesce(sum(whole) FILTER (kept AND c.user_id IS NULL), 0) AS unassigned_revenue,
       coalesce(sum(whole) FILTER (kept AND c.user_id IS NOT NULL), 0) AS customer_revenue
FROM delivered d LEFT JOIN identity_current c ON c.user_id = d.user_id
GROUP BY 1
