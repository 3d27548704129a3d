SELECT file_id, column_name, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, :white_space) = '') AS blank_count,
    count(*) FILTER (trim(cell, :white_space) = '#N/A') AS na_count,
    count(DISTINCT cell) AS distinct_texts, max(length(cell)) AS max_length,
    IF(ends_with(column_name, '_id'),
        count(DISTINCT TRY_CAST(regexp_extract(trim(cell, :white_space), '^[+-]?[0-9]{1,18}$') AS BIGINT)),
        NULL) AS distinct_ids
FROM post_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (org_id, location_id, series_id, start_date, start_time,
    name, description, backblast, user_id, post_type))
GROUP BY file_id, column_name
