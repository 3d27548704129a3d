SELECT reference, target, id AS missing_id, count(*) AS row_count
FROM (
    SELECT 'users.home_region_id', 'orgs', home_region_id FROM users
    UNION ALL SELECT 'event_instances.org_id', 'orgs', org_id FROM event_instances
    UNION ALL SELECT 'lookups.org_id', 'orgs', org_id FROM lookups
    UNION ALL SELECT 'user_grants.org_id', 'orgs', org_id FROM user_grants
    UNION ALL SELECT 'attendance.user_id', 'users', user_id FROM attendance
    UNION ALL SELECT 'slack_users.user_id', 'users', user_id FROM slack_users
    UNION ALL SELECT 'user_grants.user_id', 'users', user_id FROM user_grants
    UNION ALL SELECT 'attendance.event_instance_id', 'event_instances', event_instance_id FROM attendance
    UNION ALL SELECT 'event_type_links.owner_id', 'event_instances', owner_id
    FROM event_type_links WHERE kind = 'instance'
    UNION ALL SELECT 'attendance_type_links.attendance_id', 'attendance', attendance_id FROM attendance_type_links
    UNION ALL SELECT 'event_instances.location_id', 'location', location_id FROM event_instances
    UNION ALL SELECT 'event_instances.series_id', 'series', series_id FROM event_instances
    UNION ALL SELECT 'event_type_links.owner_id', 'series', owner_id FROM event_type_links WHERE kind = 'series'
    UNION ALL SELECT 'event_type_links.event_type_id', 'event_type', event_type_id FROM event_type_links
    UNION ALL SELECT 'user_grants.ref_id', kind, ref_id FROM user_grants WHERE kind IN ('role', 'position')
) named (reference, target, id)
ANTI JOIN (
    SELECT kind, id FROM lookups UNION ALL SELECT 'orgs', id FROM orgs UNION ALL SELECT 'users', id FROM users
    UNION ALL SELECT 'event_instances', id FROM event_instances UNION ALL SELECT 'attendance', id FROM attendance
) stored (target, id) USING (target, id)
WHERE id IS NOT NULL
GROUP BY ALL
