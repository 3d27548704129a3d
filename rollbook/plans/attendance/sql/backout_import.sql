SELECT table_name, step::BIGINT AS step, stored AS rows_stored, stored + added AS rows_after_import,
    added AS rows_deleted, stored AS rows_left
FROM (VALUES
    ('attendance_type_links', 1, (SELECT count(*) FROM attendance_type_links),
        (SELECT count(attendance_type_id) FROM loaded_posts)),
    ('attendance', 2, (SELECT count(*) FROM attendance), (SELECT count(*) FROM loaded_posts)),
    ('event_instances', 3, (SELECT count(*) FROM event_instances), (SELECT count(*) FROM loaded_events))
) sizes (table_name, step, stored, added)
