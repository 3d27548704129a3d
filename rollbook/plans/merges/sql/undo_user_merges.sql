WITH harmful AS (
    SELECT DISTINCT request_id FROM attendance_fates f
    WHERE action LIKE 'delete%' AND NOT is_planned AND NOT EXISTS (
        FROM attendance s WHERE s.user_id = f.new_id AND s.event_instance_id = f.event_instance_id AND NOT s.is_planned
    )
),
changes (request_id, what) AS (
    SELECT request_id, 'user' FROM user_pairs
    UNION ALL SELECT request_id, 'chat' FROM slack_users JOIN user_pairs ON user_id = old_id
    UNION ALL SELECT request_id, 'grant ' || action FROM grant_fates
    UNION ALL SELECT request_id, action FROM attendance_fates
    UNION ALL SELECT request_id, 'link' FROM attendance_fates JOIN attendance_type_links ON attendance_id = id
    WHERE action LIKE 'delete%'
)
SELECT request_id, count(what) > 0 AS undone, count(*) FILTER (what = 'user') AS users_restored,
    count(*) FILTER (what = 'chat') AS slack_restored, count(*) FILTER (what = 'grant delete') AS grants_restored,
    count(*) FILTER (what LIKE 'delete%') AS attendance_restored, count(*) FILTER (what = 'link') AS links_restored,
    count(*) FILTER (what = 'grant update') AS grants_returned, count(*) FILTER (what = 'update') AS attendance_returned
FROM (SELECT DISTINCT request_id FROM user_pairs)
LEFT JOIN (FROM changes SEMI JOIN harmful USING (request_id)) USING (request_id)
GROUP BY request_id
