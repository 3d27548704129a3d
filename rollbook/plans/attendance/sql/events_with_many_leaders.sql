SELECT file_id, row_idx, first_row_idx,
    row_number() OVER (PARTITION BY file_id, first_row_idx ORDER BY row_idx) AS q_number,
    count(*) OVER (PARTITION BY file_id, first_row_idx) AS q_count,
    user_id, org_id, location_id, start_date, event_name AS name
FROM posts
WHERE post_type = 'Q'
QUALIFY q_count > 1
