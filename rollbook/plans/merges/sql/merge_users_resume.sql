SELECT u.id AS user_id, (SELECT count(*) FROM user_pairs WHERE new_id = u.id) AS accounts_absorbed,
    (SELECT count(*) FROM merged_slack_users s WHERE s.user_id = u.id) AS slack_rows,
    (SELECT count(*) FROM merged_grants g WHERE g.user_id = u.id) AS grant_rows,
    (SELECT count(*) FROM merged_attendance a WHERE a.user_id = u.id) AS attendance_rows
FROM merged_users u
