SELECT id, event_instance_id, IF(action = 'update', new_id, user_id) AS user_id, is_planned, action
FROM attendance_fates
