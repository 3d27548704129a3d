WITH asking AS (SELECT * FROM user_records WHERE '' NOT IN (email, slack_id, slack_team_id)),
created AS (
    SELECT email, (SELECT max(id) FROM taken_user_ids) + row_number() OVER (ORDER BY min(turn)) AS user_id,
        nullif(arg_min(nickname, turn), '') AS user_name, false AS is_admin, false AS is_owner, false AS is_bot
    FROM asking ANTI JOIN users USING (email)
    GROUP BY email
)
SELECT file_id, row_idx, IF(user_id IS NULL, 'email_exists', 'created') AS outcome, email, slack_id, slack_team_id,
    user_id, user_name, is_admin, is_owner, is_bot
FROM asking LEFT JOIN created USING (email)
