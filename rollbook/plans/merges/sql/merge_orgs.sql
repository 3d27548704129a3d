SELECT request_id, IF(blocking_refs > 0, 'moved_only', verdict) AS verdict, instances_moved, series_moved, blocking_refs
FROM request_verdicts LEFT JOIN (
    SELECT request_id, (SELECT count(*) FROM event_instances WHERE org_id = old_id) AS instances_moved,
        (SELECT count(*) FROM lookups WHERE kind = 'series' AND org_id = old_id) AS series_moved,
        (SELECT count(*) FROM org_memberships WHERE org_id = old_id) AS blocking_refs
    FROM org_pairs
) USING (request_id)
WHERE kind = 'org'
