WITH changes (request_id, what) AS (
    SELECT request_id, 'user' FROM user_pairs
    UNION ALL SELECT request_id, 'chat' FROM slack_users JOIN user_pairs ON user_id = old_id
    UNION ALL SELECT request_id, action || ' ' || kind FROM grant_fates
    UNION ALL SELECT request_id, action FROM attendance_fates
    UNION ALL SELECT request_id, 'link' FROM attendance_fates JOIN attendance_type_links ON attendance_id = id
    WHERE action LIKE 'delete%'
)
SELECT * EXCLUDE (kind)
FROM request_verdicts LEFT JOIN (
    SELECT request_id, count(*) FILTER (what = 'user') AS users_deleted,
        count(*) FILTER (what = 'chat') AS slack_deleted,
        count(*) FILTER (what = 'delete role') AS roles_deleted, count(*) FILTER (what = 'update role') AS roles_moved,
        count(*) FILTER (what = 'update position') AS positions_moved,
        count(*) FILTER (what = 'update api_key') AS api_keys_moved,
        count(*) FILTER (what = 'delete_planned') AS attendance_deleted_planned,
        count(*) FILTER (what = 'delete_unplanned') AS attendance_deleted_unplanned,
        count(*) FILTER (what = 'update') AS attendance_moved, count(*) FILTER (what = 'link') AS type_links_deleted
    FROM changes
    GROUP BY request_id
) USING (request_id)
WHERE kind = 'user'
