SELECT new_id, s.event_instance_id, s.is_planned AS survivor_planned, count(*) AS old_rows
FROM user_pairs JOIN attendance o ON o.user_id = old_id
JOIN (SELECT DISTINCT user_id, event_instance_id, is_planned FROM attendance WHERE is_planned IS NOT NULL) s
    ON s.user_id = new_id AND s.event_instance_id = o.event_instance_id
GROUP BY ALL
