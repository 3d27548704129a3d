SELECT file_id, org_id, location_id, start_date, count(*) AS event_count, sum(record_count)::BIGINT AS record_count,
    count(*) FILTER (q_count = 0) AS leaderless_events,
    concat_ws(',', IF(count(DISTINCT series_id) > 1, 'series_id', NULL),
        IF(count(DISTINCT start_time) > 1, 'start_time', NULL), IF(count(DISTINCT event_name) > 1, 'name', NULL),
        IF(count(DISTINCT event_description) > 1, 'description', NULL),
        IF(count(DISTINCT backblast) > 1, 'backblast', NULL)) AS differing
FROM upload_events
GROUP BY file_id, org_id, location_id, start_date
HAVING count(*) > 1
