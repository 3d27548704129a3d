SELECT *
FROM (
    SELECT n.email, unnest(['nickname', 'first_name', 'last_name', 'home_region_id']) AS column_name,
        IF(stored_id IS NULL, 'insert', 'update') AS change,
        unnest([o.nickname, o.first_name, o.last_name, o.home_region_id::VARCHAR]) AS old_value,
        unnest([n.nickname, n.first_name, n.last_name, n.home_region_id::VARCHAR]) AS new_value
    FROM uploaded_users n LEFT JOIN users o ON o.id = stored_id
)
WHERE new_value IS NOT NULL AND (old_value IS NULL OR old_value <> new_value)
