WITH numbered AS (SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS run FROM refresh_runs WHERE state = 'success'),
run_orders AS (
    SELECT r.run, o.order_id,
           arg_max(struct_pack(u := o.user_id, a := o.amount), row(o.ingestion_timestamp, o.place)) AS kept
    FROM numbered r JOIN (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp, user_id NULLS LAST, amount NULLS LAST, trim(order_status, ' ') NULLS LAST,
                                     order_timestamp NULLS LAST, trim(order_priority, ' ') NULLS LAST, source_file NULLS LAST) AS place
        FROM (SELECT *, CAST(round(CAST(order_amount AS DECIMAL(38, 12))) AS BIGINT) AS amount FROM raw_orders WHERE order_id IS NOT NULL)
    ) o ON o.ingestion_timestamp <= r.started_at
    GROUP BY 1, 2
),
totals AS (
    SELECT o.run, c.unified_customer_id AS id, count(*) AS orders, CAST(sum(o.kept.a) AS BIGINT) AS revenue
    FROM run_orders o JOIN run_current c ON c.run = o.run AND c.user_id = o.kept.u GROUP BY 1, 2
),
compared AS (
    SELECT coalesce(n.run, p.run + 1) AS run, coalesce(n.id, p.id) AS id, n.orders, n.revenue,
           CASE WHEN p.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete'
                WHEN n.orders <> p.orders OR n.revenue IS DISTINCT FROM p.revenue THEN 'update' END AS operation
    FROM totals n FULL JOIN totals p ON p.run = n.run - 1 AND p.id = n.id
)
SELECT r.run_id, c.id AS unified_customer_id, c.operation, c.orders AS total_orders, c.revenue AS total_revenue,
       CASE WHEN c.orders IS NULL THEN NULL WHEN c.revenue > 1000 THEN 'High Value' WHEN c.revenue >= 500 THEN 'Mid Value' ELSE 'Low Value' END AS value_segment,
       CASE WHEN c.orders IS NULL THEN NULL WHEN c.orders = 1 THEN 'One Timer' WHEN c.orders <= 3 THEN 'Repeat' ELSE 'Loyal' END AS frequency_segment
FROM compared c JOIN numbered r USING (run) WHERE c.operation IS NOT NULL
