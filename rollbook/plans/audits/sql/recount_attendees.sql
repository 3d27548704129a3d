SELECT *
FROM (
    SELECT e.id AS event_instance_id, pax_count AS stored_count,
        (SELECT count(DISTINCT user_id) FROM attendance a WHERE a.event_instance_id = e.id AND NOT is_planned)
            AS count_before_merge,
        (SELECT count(DISTINCT user_id) FROM merged_attendance a WHERE a.event_instance_id = e.id AND NOT is_planned)
            AS new_count
    FROM event_instances e
)
WHERE stored_count IS NULL OR stored_count <> new_count
