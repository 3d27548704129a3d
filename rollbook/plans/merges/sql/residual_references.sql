WITH merged (reference, id) AS (
    SELECT 'attendance.user_id', user_id FROM merged_attendance
    UNION ALL SELECT 'slack_users.user_id', user_id FROM merged_slack_users
    UNION ALL SELECT 'user_grants.user_id', user_id FROM merged_grants
    UNION ALL SELECT reference, coalesce(new_id, id) FROM merge_column_values LEFT JOIN org_pairs ON id = old_id
    WHERE reference IN ('event_instances.org_id', 'lookups.org_id')
    UNION ALL SELECT * FROM merge_column_values WHERE reference IN ('users.home_region_id', 'user_grants.org_id')
    UNION ALL SELECT 'event_type_links.event_type_id', coalesce(new_id, event_type_id) FROM type_link_fates
    WHERE action <> 'delete'
),
olds AS (SELECT reference, old_id AS id FROM accepted_pairs JOIN merge_columns USING (kind)),
survivors AS (SELECT DISTINCT reference, new_id AS id FROM accepted_pairs JOIN merge_columns USING (kind))
SELECT reference, kind,
    (SELECT count(*) FROM merge_column_values v NATURAL JOIN olds WHERE v.reference = c.reference) AS old_before,
    (SELECT count(*) FROM merged v NATURAL JOIN olds WHERE v.reference = c.reference) AS old_after,
    (SELECT count(*) FROM merge_column_values v NATURAL JOIN survivors
    WHERE v.reference = c.reference) AS survivor_before,
    (SELECT count(*) FROM merged v NATURAL JOIN survivors WHERE v.reference = c.reference) AS survivor_after
FROM merge_columns c
