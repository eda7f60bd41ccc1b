WITH first_seen AS (SELECT old_user_id, new_user_id, min(run) AS first_run FROM run_swaps GROUP BY 1, 2),
changes AS (
    SELECT c.run, c.user_id, p.unified_customer_id AS old_unified_customer_id, c.unified_customer_id AS new_unified_customer_id
    FROM run_current c JOIN run_current p ON p.run = c.run - 1 AND p.user_id = c.user_id
    WHERE p.unified_customer_id <> c.unified_customer_id
),
deciding AS (
    SELECT * FROM (
        SELECT c.*, p.visited, rank() OVER (PARTITION BY p.run, p.old_user_id ORDER BY p.effective_from DESC NULLS FIRST, p.hops DESC, p.new_user_id DESC) AS place
        FROM changes c JOIN run_paths p ON p.run = c.run AND p.old_user_id = c.user_id) WHERE place = 1
),
hops AS (SELECT *, unnest(range(1, len(visited))) AS hop FROM deciding),
new_hops AS (
    SELECT h.run, h.user_id, min(CASE WHEN f.first_run < h.run THEN 3 WHEN h.hop = 1 THEN 1 ELSE 2 END) AS reason
    FROM hops h JOIN first_seen f ON f.old_user_id = h.visited[h.hop] AND f.new_user_id = h.visited[h.hop + 1]
    GROUP BY 1, 2
)
SELECT (SELECT run_id FROM (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS n FROM refresh_runs WHERE state = 'success') WHERE n = c.run) AS run_id,
       user_id, old_unified_customer_id, new_unified_customer_id,
       ['new_swap', 'chain_extension', 'redelivered_swap'][reason] AS reason
FROM changes c JOIN new_hops USING (run, user_id)
