SELECT listed.*, orgs.name AS parent_name
FROM (
    SELECT 'org', id, name, org_type, NULL FROM orgs
    UNION ALL SELECT 'user', id, nickname, email, home_region_id FROM users
    UNION ALL SELECT kind, id, name, NULL, IF(kind = 'series', org_id, NULL)
    FROM lookups WHERE kind IN ('location', 'series')
) listed (entity, id, label, detail, parent_id)
LEFT JOIN orgs ON orgs.id = parent_id
