SELECT file_id, first_row_idx, org_id, location_id, IF(series_id = '', 'None', series_id) AS series_id, start_date,
    IF(start_time = '', 'N/A', start_time) AS start_time, event_name AS name,
    nullif(left(event_description, 100), '') || IF(length(event_description) > 100, '...', '') AS description,
    nullif(left(backblast, 100), '') || IF(length(backblast) > 100, '...', '') AS backblast,
    record_count AS pax_count
FROM upload_events SEMI JOIN loaded_files USING (file_id)
