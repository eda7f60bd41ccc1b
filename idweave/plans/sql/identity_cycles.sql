SELECT a AS user_id, least(a, min(b)) AS cycle_id, count(*) + 1 AS cycle_size FROM (
  SELECT DISTINCT p.old_user_id AS a, p.new_user_id AS b FROM identity_chain p
  WHERE EXISTS (SELECT 1 FROM identity_chain q WHERE q.old_user_id = p.new_user_id AND q.new_user_id = p.old_user_id))
GROUP BY a
