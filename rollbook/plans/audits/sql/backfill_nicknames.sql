SELECT user_id, first(candidate ORDER BY accounts DESC, candidate) AS nickname, count(*) AS candidate_count
FROM (
    SELECT user_id, trim(user_name, :white_space) AS candidate, count(*) AS accounts
    FROM slack_users JOIN users ON id = user_id
    WHERE coalesce(nickname, '') = '' AND slack_id IS NOT NULL AND is_bot IS NOT TRUE
    GROUP BY ALL
)
WHERE candidate <> ''
GROUP BY user_id
