SELECT new_id, side, user_id, nickname, g.kind, IF(g.kind = 'api_key', g.name, l.name) AS grant_name,
    o.name AS org_name, org_type
FROM (
    SELECT new_id, 'old' AS side, user_grants.* FROM user_grants JOIN user_pairs ON user_id = old_id
    UNION ALL
    SELECT user_id, 'new', * FROM user_grants WHERE kind = 'role' AND user_id IN (SELECT new_id FROM user_pairs)
) g
LEFT JOIN users u ON u.id = user_id
LEFT JOIN orgs o ON o.id = g.org_id
LEFT JOIN lookups l ON l.kind = g.kind AND l.id = ref_id
