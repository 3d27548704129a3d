WITH addresses AS (SELECT id, email, nullif(lower(trim(email, :white_space)), '') AS folded FROM users)
SELECT slack_id, slack_team_id, email, len(matches) AS match_count, IF(len(matches) = 1, matches[1], NULL) AS user_id
FROM (
    SELECT *, coalesce(
        (SELECT list(id) FROM addresses a WHERE a.email = s.email AND folded IS NOT NULL),
        (SELECT list(id) FROM addresses WHERE folded = lower(trim(s.email, :white_space))), []) AS matches
    FROM slack_users s ANTI JOIN users ON id = user_id
    WHERE is_bot IS NOT TRUE
)
