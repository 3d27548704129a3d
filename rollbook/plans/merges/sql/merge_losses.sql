SELECT *
FROM (
    SELECT f.id AS attendance_id, f.event_instance_id, f.user_id AS old_id, new_id,
        f.is_planned IS FALSE AND NOT EXISTS (FROM attendance s WHERE s.user_id = new_id
            AND s.event_instance_id = f.event_instance_id AND NOT s.is_planned) AS lost_attendance,
        c.is_q AND NOT EXISTS (FROM credited_attendance s WHERE s.user_id = new_id
            AND s.event_instance_id = f.event_instance_id AND s.is_q) AS lost_q,
        c.is_coq AND NOT EXISTS (FROM credited_attendance s WHERE s.user_id = new_id
            AND s.event_instance_id = f.event_instance_id AND s.is_coq) AS lost_coq
    FROM attendance_fates f JOIN credited_attendance c USING (id)
    WHERE action LIKE 'delete%'
)
WHERE lost_attendance OR lost_q OR lost_coq
