SELECT * EXCLUDE (is_parsed)
FROM (
    SELECT 'post_rows' AS source, file_id, row_idx,
        unnest(['org_id', 'location_id', 'series_id', 'user_id', 'start_date']) AS column_name,
        unnest([org_id, location_id, series_id, user_id, start_date]) AS raw_value,
        unnest([org_no, location_no, series_no, user_no, year(day)]) IS NOT NULL AS is_parsed
    FROM parsed_posts
    UNION ALL SELECT 'user_rows', file_id, row_idx, 'home_region_id', home_region_id, region_no IS NOT NULL
    FROM user_records
)
WHERE raw_value <> '' AND NOT is_parsed
