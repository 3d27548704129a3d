WITH memberships AS (SELECT home_region_id AS org_id FROM merged_users UNION ALL SELECT org_id FROM merged_grants),
deleted_orgs AS (SELECT old_id FROM org_pairs ANTI JOIN memberships ON org_id = old_id),
fates (table_name, is_updated, is_deleted) AS (
    SELECT 'users', false, id IN (SELECT old_id FROM user_pairs) FROM users
    UNION ALL SELECT 'orgs', false, id IN (FROM deleted_orgs) FROM orgs
    UNION ALL SELECT 'lookups', kind = 'series' AND org_id IN (SELECT old_id FROM org_pairs),
        kind = 'event_type' AND id IN (SELECT old_id FROM type_pairs) FROM lookups
    UNION ALL SELECT 'event_instances', org_id IN (SELECT old_id FROM org_pairs), false FROM event_instances
    UNION ALL SELECT 'attendance', action = 'update', action LIKE 'delete%' FROM attendance_fates
    UNION ALL SELECT 'attendance_type_links', false,
        attendance_id IN (SELECT id FROM attendance_fates WHERE action LIKE 'delete%') FROM attendance_type_links
    UNION ALL SELECT 'event_type_links', action = 'update', action = 'delete' FROM type_link_fates
    UNION ALL SELECT 'slack_users', false, user_id IN (SELECT old_id FROM user_pairs) FROM slack_users
    UNION ALL SELECT 'user_grants', action = 'update', action = 'delete' FROM grant_fates
)
SELECT names.table_name, count(fates.table_name) AS rows_before, count(*) FILTER (is_updated) AS rows_updated,
    count(*) FILTER (is_deleted) AS rows_deleted, rows_before - rows_deleted AS rows_after
FROM unnest(['users', 'orgs', 'lookups', 'event_instances', 'attendance', 'attendance_type_links', 'event_type_links',
    'slack_users', 'user_grants']) names (table_name)
LEFT JOIN fates ON fates.table_name = names.table_name
GROUP BY names.table_name
