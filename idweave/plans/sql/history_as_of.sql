WITH published AS (
    SELECT run FROM (SELECT row_number() OVER (ORDER BY started_at, run_id) AS run, coalesce(finished_at, started_at) AS published_at
                     FROM refresh_runs WHERE state = 'success')
    WHERE published_at <= TIMESTAMP '2024-04-01 00:00:00'
),
known AS (SELECT * FROM run_current WHERE run IN (SELECT run FROM published))
SELECT v.user_id, v.unified_customer_id, v.effective_from, v.effective_from AS valid_from,
       lead(v.effective_from) OVER (PARTITION BY v.user_id ORDER BY v.run) AS valid_to,
       c.unified_customer_id AS current_unified_customer_id
FROM (SELECT *, max(effective_from) OVER (PARTITION BY user_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM known) v
JOIN known c ON c.user_id = v.user_id AND c.run = (SELECT max(run) FROM published)
WHERE v.prior IS NULL OR v.effective_from > v.prior
