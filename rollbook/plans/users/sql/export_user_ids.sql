SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY row_idx) AS record_no, r.nickname, r.first_name,
    r.last_name, email, r.home_region_id, slack_id, slack_team_id, user_id AS id, stored_id IS NULL AS is_new
FROM loaded_user_records r JOIN uploaded_users USING (email)
