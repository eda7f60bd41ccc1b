WITH merges AS (
    SELECT run_id, started_at, lag(started_at) OVER (ORDER BY started_at, run_id) AS before FROM refresh_runs WHERE state = 'success'
),
deliveries AS (
    SELECT 'bronze_user_events' AS table_name, event_id AS key, ingestion_timestamp AS loaded FROM raw_user_events WHERE event_id IS NOT NULL
    UNION ALL SELECT 'bronze_orders', order_id, ingestion_timestamp FROM raw_orders WHERE order_id IS NOT NULL
),
first_loads AS (SELECT table_name, key, min(loaded) AS first_loaded FROM deliveries GROUP BY 1, 2),
merged AS (
    SELECT DISTINCT m.run_id, d.table_name, d.key, m.before IS NOT NULL AND f.first_loaded <= m.before AS held
    FROM deliveries d JOIN merges m ON d.loaded <= m.started_at AND (m.before IS NULL OR d.loaded > m.before)
    JOIN first_loads f ON f.table_name = d.table_name AND f.key = d.key
)
SELECT m.run_id, t.table_name, count(*) FILTER (WHERE NOT g.held) AS inserted_rows, count(*) FILTER (WHERE g.held) AS replaced_rows
FROM merges m CROSS JOIN (VALUES ('bronze_user_events'), ('bronze_orders')) t(table_name)
LEFT JOIN merged g ON g.run_id = m.run_id AND g.table_name = t.table_name
GROUP BY 1, 2
