SELECT 'event_instances' AS table_name, id AS row_id, request_id, 'update' AS change, old_id AS org_before,
    new_id AS org_after
FROM event_instances JOIN org_pairs ON org_id = old_id
UNION ALL
SELECT 'series', id, request_id, 'update', old_id, new_id
FROM lookups JOIN org_pairs ON org_id = old_id WHERE kind = 'series'
UNION ALL
SELECT 'orgs', old_id, request_id, 'delete', old_id, NULL FROM org_pairs ANTI JOIN org_memberships ON org_id = old_id
