SELECT file_id, first_row_idx, org_id, location_id, IF(series_id = '', 'None', series_id) AS series_id, start_date,
    IF(start_time = '', 'N/A', start_time) AS start_time, event_name AS name,
    IF(event_description = '', 'N/A', left(event_description, 80)) AS description
FROM upload_events
WHERE q_count = 0
