SELECT file_id, min(row_idx) AS first_row_idx, org_id, location_id, series_id, start_date, name, user_id,
    count(*) AS record_count, string_agg(row_idx, ',' ORDER BY row_idx) AS row_list
FROM post_cells
GROUP BY ALL
HAVING count(*) > 1
