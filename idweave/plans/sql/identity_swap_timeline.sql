SELECT CAST(m.effective_from AS DATE) AS swap_date, count(*) AS swaps,
       count(*) FILTER (WHERE m.new_user_id IN (SELECT user_id FROM customer_base WHERE user_id IS NOT NULL)) AS merges,
       count(*) - count(*) FILTER (WHERE m.new_user_id IN (SELECT user_id FROM customer_base WHERE user_id IS NOT NULL)) AS renames
FROM bronze_identity_map m GROUP BY 1
