SELECT file_id, row_idx, first_row_idx, attendance_id, instance_id AS event_instance_id, user_no AS user_id,
    false AS is_planned, attendance_type_id
FROM loaded_posts
