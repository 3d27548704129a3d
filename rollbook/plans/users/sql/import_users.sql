SELECT file_id, row_idx, 'loaded' AS verdict, IF(stored_id IS NULL
    AND turn = first_turn, 'inserted', 'updated') AS action,
    stored_id, user_id
FROM loaded_user_records JOIN uploaded_users USING (email)
UNION ALL
SELECT file_id, row_idx,
    ['required', 'bad_region', 'unknown_region'][min(check_no) OVER (PARTITION BY file_id)] AS verdict, NULL, NULL, NULL
FROM user_records
QUALIFY verdict IS NOT NULL
