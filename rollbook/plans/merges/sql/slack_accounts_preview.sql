SELECT request_id, user_id, user_name, name AS workspace_name
FROM slack_users JOIN user_pairs ON user_id = old_id
LEFT JOIN lookups ON kind = 'slack_space' AND team_id = slack_team_id
