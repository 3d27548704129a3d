SELECT e.id AS event_instance_id, org_id, start_date, count(DISTINCT user_id) AS attendee_count,
    count(DISTINCT user_id) FILTER (is_q) AS q_count, count(DISTINCT user_id) FILTER (is_coq) AS coq_count,
    IF(q_count = 0, 'no_leader', 'many_leaders') AS problem
FROM event_instances e JOIN credited_attendance a ON a.event_instance_id = e.id
WHERE NOT is_planned
GROUP BY e.id, org_id, start_date
HAVING q_count <> 1
