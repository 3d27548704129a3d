WITH pairs AS (
    SELECT user_id AS old_id, first_value(user_id) OVER (PARTITION BY cluster_id ORDER BY visits DESC, user_id)
        AS new_id
    FROM (SELECT *, (SELECT count(*) FROM attendance a WHERE a.user_id = c.user_id) AS visits FROM user_clusters c)
    QUALIFY old_id <> new_id
),
changes (new_id, what) AS (
    SELECT new_id, 'user' FROM pairs
    UNION ALL SELECT new_id, 'chat' FROM slack_users JOIN pairs ON user_id = old_id
    UNION ALL SELECT new_id, IF(EXISTS (FROM attendance s WHERE s.user_id = new_id
        AND s.event_instance_id = a.event_instance_id AND s.is_planned IS NOT NULL), 'deleted', 'moved')
    FROM attendance a JOIN pairs ON user_id = old_id
)
SELECT new_id, count(*) FILTER (what = 'user') AS users_deleted, count(*) FILTER (what = 'chat') AS slack_deleted,
    count(*) FILTER (what = 'deleted') AS attendance_deleted, count(*) FILTER (what = 'moved') AS attendance_moved
FROM changes
GROUP BY new_id
