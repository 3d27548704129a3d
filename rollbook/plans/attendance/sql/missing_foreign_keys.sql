SELECT file_id, column_name, missing_id, count(*) AS record_count, min(row_idx) AS first_row_idx
FROM (
    SELECT file_id, row_idx, 'org_id' AS column_name, org_no AS missing_id
    FROM parsed_posts ANTI JOIN orgs ON id = org_no
    UNION ALL SELECT file_id, row_idx, 'location_id', location_no
    FROM parsed_posts ANTI JOIN lookups ON id = location_no AND kind = 'location'
    UNION ALL SELECT file_id, row_idx, 'series_id', series_no
    FROM parsed_posts ANTI JOIN lookups ON id = series_no AND kind = 'series'
    UNION ALL SELECT file_id, row_idx, 'user_id', user_no FROM parsed_posts ANTI JOIN users ON id = user_no
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
