WITH grants AS (
    SELECT request_id, EXISTS (FROM user_grants s WHERE s.org_id = new_id AND s.user_id = g.user_id AND s.kind = g.kind
                               AND s.ref_id = g.ref_id) AS is_held
    FROM user_grants g JOIN org_pairs ON org_id = old_id
)
SELECT request_id, (SELECT count(*) FROM event_instances WHERE org_id = old_id) AS instances_moved,
    (SELECT count(*) FROM lookups WHERE kind = 'series' AND org_id = old_id) AS series_moved,
    (SELECT count(*) FROM users WHERE home_region_id = old_id) AS users_moved,
    (SELECT count(*) FROM grants g WHERE g.request_id = p.request_id AND is_held) AS grants_deleted,
    (SELECT count(*) FROM grants g WHERE g.request_id = p.request_id AND NOT is_held) AS grants_moved
FROM org_pairs p
