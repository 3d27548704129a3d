WITH offered AS (
    SELECT file_id, first_row_idx, instance_id,
        json_array(org_no, location_no, series_no, day, nullif(start_time, ''), event_name,
            nullif(event_description, ''), nullif(backblast, ''))::VARCHAR AS workout
    FROM loaded_events
),
stored AS (
    SELECT json_array(org_id, location_id, series_id, start_date, start_time, name, description, backblast)::VARCHAR
        AS workout, min(id) AS stored_id
    FROM event_instances
    GROUP BY 1
),
added AS (
    SELECT min(instance_id) AS instance_id
    FROM offered JOIN loaded_posts p USING (instance_id) LEFT JOIN stored USING (workout)
    WHERE NOT EXISTS (FROM attendance a WHERE a.event_instance_id = stored_id AND a.user_id = p.user_no
        AND NOT is_planned)
    GROUP BY workout, user_no
)
SELECT file_id, first_row_idx,
    CASE WHEN stored_id IS NOT NULL THEN 'stored'
        WHEN row_number() OVER (PARTITION BY workout ORDER BY file_id, first_row_idx) = 1 THEN 'new'
        ELSE 'repeat' END AS action,
    stored_id, (SELECT count(*) FROM added WHERE added.instance_id = offered.instance_id) AS attendees_added
FROM offered LEFT JOIN stored USING (workout)
