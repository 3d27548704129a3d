SELECT * EXCLUDE (kind)
FROM request_verdicts LEFT JOIN (
    SELECT request_id, count(*) FILTER (kind = 'series') AS series_affected,
        count(*) FILTER (kind = 'instance') AS instances_affected,
            count(*) FILTER (action = 'delete') AS duplicates_removed,
        count(*) FILTER (action = 'update') AS records_updated
    FROM type_pairs LEFT JOIN type_link_fates USING (request_id)
    GROUP BY request_id
) USING (request_id)
WHERE kind = 'event_type'
