SELECT file_id, step::BIGINT AS step, table_name, key_column, count(*) AS id_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT file_id, 1, 'attendance_type_links', 'attendance_id', attendance_id FROM loaded_posts
    WHERE attendance_type_id IS NOT NULL
    UNION ALL SELECT file_id, 2, 'attendance', 'id', attendance_id FROM loaded_posts
    UNION ALL SELECT file_id, 3, 'event_instances', 'id', instance_id FROM loaded_events
) listed (file_id, step, table_name, key_column, id)
GROUP BY ALL
