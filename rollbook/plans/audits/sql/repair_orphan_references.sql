WITH judged_attendance AS (
    SELECT id, user_id NOT IN (SELECT id FROM users)
        OR event_instance_id NOT IN (SELECT id FROM event_instances) AS is_broken
    FROM attendance
),
judged (table_name, is_cleared, is_broken) AS (
    SELECT 'users', true, home_region_id NOT IN (SELECT id FROM orgs) FROM users
    UNION ALL SELECT 'lookups', true, org_id NOT IN (SELECT id FROM orgs) FROM lookups
    UNION ALL SELECT 'slack_users', true, user_id NOT IN (SELECT id FROM users) FROM slack_users
    UNION ALL SELECT 'event_instances', true, org_id NOT IN (SELECT id FROM orgs)
        OR location_id NOT IN (SELECT id FROM lookups WHERE kind = 'location')
        OR series_id NOT IN (SELECT id FROM lookups WHERE kind = 'series')
    FROM event_instances
    UNION ALL SELECT 'attendance', false, is_broken FROM judged_attendance
    UNION ALL SELECT 'attendance_type_links', false,
        attendance_id NOT IN (SELECT id FROM judged_attendance WHERE NOT is_broken)
    FROM attendance_type_links
    UNION ALL SELECT 'event_type_links', false, event_type_id NOT IN (SELECT id FROM lookups WHERE kind = 'event_type')
        OR (kind = 'series' AND owner_id NOT IN (SELECT id FROM lookups WHERE kind = 'series'))
        OR (kind = 'instance' AND owner_id NOT IN (SELECT id FROM event_instances))
    FROM event_type_links
    UNION ALL SELECT 'user_grants', false, user_id NOT IN (SELECT id FROM users) OR org_id NOT IN (SELECT id FROM orgs)
        OR (kind = 'role' AND ref_id NOT IN (SELECT id FROM lookups WHERE kind = 'role'))
        OR (kind = 'position' AND ref_id NOT IN (SELECT id FROM lookups WHERE kind = 'position'))
    FROM user_grants
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (is_broken AND is_cleared) AS rows_updated,
    count(*) FILTER (is_broken AND NOT is_cleared) AS rows_deleted, rows_before - rows_deleted AS rows_after
FROM judged
GROUP BY table_name
