WITH copies AS (
    SELECT id, min(id) OVER alike AS survivor_id, count(*) OVER alike - 1 AS instances_deleted
    FROM event_instances LEFT JOIN org_pairs ON org_id = old_id
    WINDOW alike AS (
        PARTITION BY coalesce(new_id, org_id), location_id, series_id, start_date, start_time, name, description,
            backblast
    )
    QUALIFY instances_deleted > 0
)
SELECT survivor_id, instances_deleted, count(*) FILTER (stays) AS attendance_kept,
    count(*) FILTER (NOT stays) AS attendance_deleted, count(*) FILTER (stays AND NOT is_planned) AS pax_count
FROM (
    SELECT survivor_id, instances_deleted, is_planned,
        a.id = min(a.id) OVER (PARTITION BY survivor_id, user_id, is_planned) AS stays
    FROM copies LEFT JOIN attendance a ON event_instance_id = copies.id
)
GROUP BY ALL
