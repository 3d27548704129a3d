-- uploads: helpdesk_rows
SELECT *, count(*) AS record_count
FROM (
    SELECT sent.file_id, latest_file_id AS corrected_by,
        unnest(['org_id', 'location_id', 'series_id']) AS column_name,
        unnest([sent.org_no, sent.location_no, sent.series_no]) AS wrong_id,
        unnest([resent.org_no, resent.location_no, resent.series_no]) AS right_id
    FROM file_versions
    JOIN parsed_posts AS sent USING (file_id)
    JOIN parsed_posts AS resent ON resent.file_id = latest_file_id AND resent.row_idx = sent.row_idx
)
WHERE wrong_id IS DISTINCT FROM right_id
GROUP BY ALL
