SELECT *
FROM file_verdicts
JOIN (SELECT file_id, count(*) AS record_count FROM post_rows GROUP BY file_id) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(DISTINCT first_row_idx) AS event_count, count(*) AS attendance_count,
        count(*) FILTER (post_type = 'Q') AS q_count, count(*) FILTER (post_type = 'Co-Q') AS coq_count,
        count(DISTINCT org_id) AS org_count, count(DISTINCT location_id) AS location_count,
        min(day) AS oldest_date, max(day) AS newest_date
    FROM loaded_posts
    GROUP BY file_id
) USING (file_id)
