SELECT org_id, count(*) AS instance_count, sum(coalesce(pax_count, 0))::BIGINT AS pax_total,
    sum(attendance_rows)::BIGINT AS attendance_count, sum(link_rows)::BIGINT AS link_count
FROM (
    SELECT org_id, pax_count, (SELECT count(*) FROM attendance WHERE event_instance_id = e.id) AS attendance_rows,
        (SELECT count(*) FROM attendance a JOIN attendance_type_links ON attendance_id = a.id
         WHERE event_instance_id = e.id) AS link_rows
    FROM event_instances e
    UNION ALL SELECT org_no, record_count, record_count, q_count + coq_count FROM loaded_events
)
WHERE org_id IS NOT NULL
GROUP BY org_id
