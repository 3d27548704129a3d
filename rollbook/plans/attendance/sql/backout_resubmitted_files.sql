SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, * EXCLUDE (file_id, content)
FROM (
    SELECT file_id,
        list_sort(list([org_id, location_id, series_id, start_date, start_time, name, description, backblast, user_id,
            post_type])) AS content,
        count(DISTINCT first_row_idx) AS instances_deleted, count(*) AS attendance_deleted,
        count(attendance_type_id) AS links_deleted
    FROM loaded_posts
    GROUP BY file_id
)
QUALIFY file_id <> original_file_id
