SELECT final_id AS org_id, count(*) AS orgs_absorbed, max(hops) AS longest_chain,
    sum(instances)::BIGINT AS instances_moved,
    sum(series)::BIGINT AS series_moved,
    sum(instances)::BIGINT + (SELECT count(*) FROM event_instances e WHERE e.org_id = final_id) AS instances_after
FROM (
    SELECT *, (SELECT count(*) FROM event_instances WHERE org_id = old_id) AS instances,
        (SELECT count(*) FROM lookups l WHERE l.kind = 'series' AND org_id = old_id) AS series
    FROM merge_chains
    WHERE kind = 'org' AND NOT in_cycle
)
GROUP BY final_id
