WITH uses AS (SELECT DISTINCT device_id, user_id FROM bronze_user_events WHERE device_id IS NOT NULL AND user_id IS NOT NULL),
personal AS (SELECT device_id FROM uses GROUP BY 1 HAVING count(*) <= 5),
links AS (
    SELECT old_user_id AS a, new_user_id AS b FROM bronze_identity_map
    UNION SELECT new_user_id, old_user_id FROM bronze_identity_map
    UNION SELECT x.user_id, y.user_id FROM uses x JOIN uses y USING (device_id) WHERE device_id IN (SELECT device_id FROM personal)
),
ids AS (
    SELECT user_id FROM customer_base WHERE user_id IS NOT NULL UNION SELECT user_id FROM bronze_user_events WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM bronze_orders WHERE user_id IS NOT NULL UNION SELECT a FROM links
),
reach AS (SELECT user_id, user_id AS other FROM ids UNION SELECT r.user_id, l.b FROM reach r JOIN links l ON r.other = l.a)
SELECT r.user_id, min(r.other) AS person_id, count(*) AS person_ids, any_value(c.unified_customer_id) AS unified_customer_id
FROM reach r LEFT JOIN identity_current c ON c.user_id = r.user_id GROUP BY r.user_id
