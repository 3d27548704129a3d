SELECT file_id, first_row_idx, instance_id AS id, org_no AS org_id, location_no AS location_id, series_no AS series_id,
    true AS is_active, false AS highlight, day AS start_date, nullif(start_time, '') AS start_time, event_name AS name,
    nullif(event_description, '') AS description, nullif(backblast, '') AS backblast, record_count AS pax_count
FROM loaded_events
