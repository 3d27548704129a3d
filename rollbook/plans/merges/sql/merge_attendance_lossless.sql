SELECT first(id ORDER BY new_id IS NOT NULL, id) AS id, coalesce(new_id, user_id) AS user_id, event_instance_id,
    is_planned,
    count(*) - 1 AS rows_deleted, bool_or(is_q) AS is_q, bool_or(is_coq) AS is_coq
FROM credited_attendance LEFT JOIN user_pairs ON user_id = old_id
WHERE coalesce(new_id, user_id) IN (SELECT new_id FROM user_pairs)
GROUP BY 2, 3, 4
