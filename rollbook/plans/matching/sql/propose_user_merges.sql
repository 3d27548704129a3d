SELECT id AS old_id, first_value(id) OVER most_active AS new_id, folded_email, email AS old_email,
    first_value(email) OVER most_active AS new_email, visits AS old_attendance
FROM (
    SELECT id, email, lower(trim(email, :white_space)) AS folded_email,
        (SELECT count(*) FROM attendance WHERE user_id = users.id) AS visits
    FROM users
)
WHERE folded_email <> ''
WINDOW most_active AS (PARTITION BY folded_email ORDER BY visits DESC, id)
QUALIFY old_id <> new_id
