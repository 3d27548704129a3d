SELECT coalesce(i.org_id::VARCHAR, '') AS org_id,
    row_number() OVER (PARTITION BY i.org_id ORDER BY i.start_date NULLS LAST, i.id, a.user_id) AS record_no,
    coalesce(i.location_id::VARCHAR, '') AS location_id,
    coalesce(i.series_id::VARCHAR, '') AS series_id,
    coalesce(i.start_date::VARCHAR, '') AS start_date,
    coalesce(i.start_time, '') AS start_time,
    coalesce(i.name, '') AS name,
    coalesce(i.description, '') AS description,
    coalesce(i.backblast, '') AS backblast,
    a.user_id::VARCHAR AS user_id,
    CASE WHEN a.led THEN 'Q' WHEN a.co_led THEN 'Co-Q' ELSE '' END AS post_type
FROM event_instances i
JOIN (
    SELECT event_instance_id, user_id,
        bool_or(attendance_type_id = 2) AS led, bool_or(attendance_type_id = 3) AS co_led
    FROM attendance LEFT JOIN attendance_type_links ON attendance_id = id
    WHERE is_planned = false
    GROUP BY ALL
) a ON a.event_instance_id = i.id
