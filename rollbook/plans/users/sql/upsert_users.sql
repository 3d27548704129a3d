SELECT u.id, u.id AS stored_id, coalesce(n.nickname, u.nickname) AS nickname,
    coalesce(n.first_name, u.first_name) AS first_name, coalesce(n.last_name, u.last_name) AS last_name, u.email,
    coalesce(n.home_region_id, u.home_region_id) AS home_region_id, status
FROM users u LEFT JOIN uploaded_users n ON n.stored_id = u.id
UNION ALL
SELECT user_id, NULL, nickname, first_name, last_name, email, home_region_id, 'active'
FROM uploaded_users
WHERE stored_id IS NULL
