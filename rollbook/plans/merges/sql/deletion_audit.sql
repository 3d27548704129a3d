SELECT kind, stored AS rows_before, stored - old + staying AS rows_after, staying AS old_rows_left
FROM (VALUES
    ('user', (SELECT count(*) FROM users), (SELECT count(*) FROM user_pairs), 0),
    ('org', (SELECT count(*) FROM orgs), (SELECT count(*) FROM org_pairs),
        (SELECT count(*) FROM org_pairs SEMI JOIN org_memberships ON org_id = old_id)),
    ('event_type', (SELECT count(*) FROM lookups WHERE kind = 'event_type'), (SELECT count(*) FROM type_pairs), 0)
) sizes (kind, stored, old, staying)
