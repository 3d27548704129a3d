SELECT file_id, column_name, id, count(*) AS record_count, min(row_idx) AS first_row_idx
FROM (
    SELECT file_id, row_idx, unnest(['org_id', 'location_id', 'series_id', 'user_id']) AS column_name,
        unnest([org_no, location_no, series_no, user_no]) AS id
    FROM parsed_posts
)
WHERE id IS NOT NULL
GROUP BY ALL
