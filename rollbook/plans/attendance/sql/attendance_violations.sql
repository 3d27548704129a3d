WITH cells AS (
    SELECT file_id, row_idx, unnest(['org_id', 'location_id', 'series_id', 'user_id', 'start_date']) AS column_name,
        unnest([org_id, location_id, series_id, user_id, start_date]) AS raw_value,
        unnest([org_no, location_no, series_no, user_no, year(day)]) AS parsed
    FROM parsed_posts
),
known (column_name, parsed) AS (
    SELECT 'org_id', id FROM orgs UNION ALL SELECT 'user_id', id FROM users
    UNION ALL SELECT kind || '_id', id FROM lookups WHERE kind IN ('location', 'series')
),
faults (file_id, row_idx, failed_check, column_name, raw_value, occurrences) AS (
    SELECT file_id, row_idx, 'required', column_name, raw_value, NULL FROM cells
    WHERE column_name <> 'series_id' AND trim(raw_value, :white_space) IN ('', '#N/A')
    UNION ALL
    SELECT file_id, row_idx, 'duplicate', 'user_id', user_id,
        greatest(count(*) OVER (PARTITION BY file_id, first_row_idx, user_id),
            count(*) OVER (PARTITION BY file_id, org_id, location_id, series_id, start_date, name, user_id)) AS times
    FROM posts QUALIFY times > 1
    UNION ALL
    SELECT file_id, first_row_idx, 'leader', 'post_type', 'Q', q_count FROM upload_events WHERE q_count <> 1
    UNION ALL
    SELECT file_id, row_idx, 'unknown_id', column_name, raw_value, NULL
    FROM cells ANTI JOIN known USING (column_name, parsed) WHERE column_name <> 'start_date' AND parsed IS NOT NULL
    UNION ALL
    SELECT file_id, row_idx, 'bad_value', column_name, raw_value, NULL FROM cells
    WHERE raw_value <> '' AND parsed IS NULL
)
SELECT faults.* FROM faults JOIN file_verdicts USING (file_id) WHERE failed_check = verdict
