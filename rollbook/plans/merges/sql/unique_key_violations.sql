SELECT key_name, user_id, scope_id, detail, count(*) FILTER (NOT merged) AS rows_before,
    count(*) FILTER (merged) AS rows_after
FROM (
    SELECT false, 'attendance', user_id, event_instance_id, is_planned::VARCHAR FROM attendance
    UNION ALL SELECT true, 'attendance', user_id, event_instance_id, is_planned::VARCHAR FROM merged_attendance
    UNION ALL SELECT false, kind, user_id, org_id, ref_id::VARCHAR FROM user_grants WHERE kind IN ('role', 'position')
    UNION ALL SELECT true, kind, user_id, org_id, ref_id::VARCHAR FROM merged_grants WHERE kind IN ('role', 'position')
) keyed (merged, key_name, user_id, scope_id, detail)
WHERE user_id IS NOT NULL AND scope_id IS NOT NULL AND detail IS NOT NULL
GROUP BY ALL
HAVING rows_after > 1
