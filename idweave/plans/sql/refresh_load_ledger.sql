WITH loads AS (
    SELECT 'raw_user_events' AS table_name, source_file, ingestion_timestamp, count(*) AS load_rows FROM raw_user_events GROUP BY 2, 3
    UNION ALL SELECT 'raw_orders', source_file, ingestion_timestamp, count(*) FROM raw_orders GROUP BY 2, 3
    UNION ALL SELECT 'raw_identity_map', source_file, ingestion_timestamp, count(*) FROM raw_identity_map GROUP BY 2, 3
),
attempts AS (SELECT DISTINCT ON (started_at) started_at, run_id FROM refresh_runs ORDER BY started_at, run_id)
SELECT table_name, source_file, ingestion_timestamp, run_id, load_rows
FROM loads ASOF LEFT JOIN attempts ON ingestion_timestamp <= started_at
