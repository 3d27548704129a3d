SELECT users.email
FROM slack_users JOIN users ON id = user_id
WHERE slack_id IS NOT NULL AND coalesce(nickname, '') = '' AND users.email IS NOT NULL
