SELECT file_id, row_idx, missing_cell AS column_name,
    CASE missing_cell WHEN 'org_id' THEN r.org_id WHEN 'location_id' THEN r.location_id
        WHEN 'start_date' THEN r.start_date ELSE r.user_id END AS raw_value
FROM posts JOIN post_rows r USING (file_id, row_idx)
WHERE missing_cell IS NOT NULL
