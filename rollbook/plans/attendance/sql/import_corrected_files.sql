-- uploads: helpdesk_rows
SELECT file_id,
    CASE WHEN is_current THEN 'current' WHEN NOT is_current THEN 'outdated' ELSE verdict END AS verdict,
    CASE WHEN file_id = latest_file_id THEN 'loaded' ELSE 'skipped' END AS action,
    latest_file_id AS standing_file_id
FROM file_verdicts LEFT JOIN file_versions USING (file_id)
