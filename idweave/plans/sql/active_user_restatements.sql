WITH days AS (
    SELECT event_date, run FROM (
        SELECT event_date, (SELECT min(run) FROM runs WHERE started_at >= event_date + INTERVAL 1 DAY) AS run
        FROM (SELECT DISTINCT date_trunc('day', event_timestamp) AS event_date FROM bronze_user_events WHERE event_timestamp IS NOT NULL))
    WHERE run IS NOT NULL
),
found AS (
    SELECT run, event_id, user_id, event_timestamp FROM (
        SELECT r.run, e.*, row_number() OVER (PARTITION BY r.run, event_id ORDER BY ingestion_timestamp DESC NULLS FIRST,
            lower(trim(event_type, ' ')) DESC NULLS FIRST, user_id DESC NULLS FIRST, device_id DESC NULLS FIRST,
            session_id DESC NULLS FIRST, product_id DESC NULLS FIRST, event_timestamp DESC NULLS FIRST, source_file DESC NULLS FIRST) AS rn
        FROM runs r JOIN raw_user_events e ON e.ingestion_timestamp <= r.started_at
        WHERE event_id IS NOT NULL AND r.run IN (SELECT run FROM days)) WHERE rn = 1
),
facts AS (
    SELECT d.event_date, d.run, true AS first, f.event_id, f.user_id, f.event_timestamp
    FROM days d JOIN found f ON f.run = d.run AND date_trunc('day', f.event_timestamp) = d.event_date
    UNION ALL
    SELECT d.event_date, d.run, false, e.event_id, e.user_id, e.event_timestamp
    FROM days d JOIN bronze_user_events e ON date_trunc('day', e.event_timestamp) = d.event_date
),
versions AS (
    SELECT user_id, unified_customer_id, effective_from, run
    FROM (SELECT *, max(effective_from) OVER (PARTITION BY user_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM run_current)
    WHERE prior IS NULL OR effective_from > prior
),
named AS (
    SELECT f.event_date, f.first, f.event_id, coalesce(arg_max(v.unified_customer_id, v.run), any_value(c.unified_customer_id)) AS customer
    FROM facts f
    LEFT JOIN versions v ON v.user_id = f.user_id AND v.run <= f.run AND v.effective_from <= f.event_timestamp
    LEFT JOIN run_current c ON c.user_id = f.user_id AND c.run = f.run
    GROUP BY 1, 2, 3
),
counts AS (SELECT event_date, count(DISTINCT customer) FILTER (first) AS first_dau, count(DISTINCT customer) FILTER (NOT first) AS replayed FROM named GROUP BY 1),
final AS (SELECT date_trunc('day', event_timestamp) AS event_date, count(DISTINCT unified_customer_id) AS final_dau FROM events_point_in_time GROUP BY 1)
SELECT CAST(d.event_date AS DATE) AS event_date,
       (SELECT run_id FROM (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS n FROM refresh_runs WHERE state = 'success') WHERE n = d.run) AS run_id,
       coalesce(first_dau, 0) AS first_dau, replayed - coalesce(first_dau, 0) AS event_change, final_dau - replayed AS identity_change, final_dau
FROM days d JOIN counts USING (event_date) JOIN final USING (event_date)
