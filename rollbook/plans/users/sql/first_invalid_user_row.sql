SELECT file_id, row_idx,
    CASE WHEN nickname = '' THEN 'nickname' WHEN email = '' THEN 'email' ELSE 'home_region_id' END AS column_name
FROM user_records
WHERE check_no = 1
QUALIFY row_idx = min(row_idx) OVER (PARTITION BY file_id)
