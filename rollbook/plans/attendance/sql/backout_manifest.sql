SELECT import_id, file_id, table_name, row_id
FROM (SELECT file_id, min(attendance_id) AS import_id FROM loaded_posts GROUP BY file_id)
JOIN (
    SELECT file_id, 'event_instances' AS table_name, instance_id AS row_id FROM loaded_events
    UNION ALL
    SELECT file_id, 'attendance', attendance_id FROM loaded_posts
    UNION ALL
    SELECT file_id, 'attendance_type_links', attendance_id FROM loaded_posts WHERE attendance_type_id IS NOT NULL
) USING (file_id)
