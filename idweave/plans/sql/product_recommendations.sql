WITH bought AS (
    SELECT DISTINCT unified_customer_id, product_id FROM events_latest_identity
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND unified_customer_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other, count(*) AS customers
    FROM bought a JOIN bought b ON a.unified_customer_id = b.unified_customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
scored AS (
    SELECT p.*, CAST(p.customers AS DOUBLE) / (a.n + b.n - p.customers) AS similarity
    FROM pairs p JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = p.other
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, customers DESC, other) AS INTEGER) AS rank FROM scored)
SELECT product_id, rank, other AS recommended_product_id, customers, similarity FROM ranked WHERE rank <= 10
