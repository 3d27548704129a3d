SELECT table_name, user_id, count(*) FILTER (NOT added) AS rows_removed, count(*) FILTER (added) AS rows_added
FROM (
    SELECT 'users', id, false FROM (FROM users EXCEPT ALL FROM merged_users)
    UNION ALL SELECT 'slack_users', user_id, false FROM (FROM slack_users EXCEPT ALL FROM merged_slack_users)
    UNION ALL SELECT 'user_grants', user_id, false FROM (FROM user_grants EXCEPT ALL FROM merged_grants)
    UNION ALL SELECT 'user_grants', user_id, true FROM (FROM merged_grants EXCEPT ALL FROM user_grants)
    UNION ALL SELECT 'attendance', user_id, false FROM (FROM attendance EXCEPT ALL FROM merged_attendance)
    UNION ALL SELECT 'attendance', user_id, true FROM (FROM merged_attendance EXCEPT ALL FROM attendance)
) differences (table_name, user_id, added)
GROUP BY ALL
