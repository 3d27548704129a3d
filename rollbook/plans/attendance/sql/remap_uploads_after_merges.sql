SELECT file_id, row_idx, org_after AS org_id, user_after AS user_id, org_changed, user_changed,
    count(*) OVER (PARTITION BY file_id, org_after, location_id, series_id, start_date, name, user_after) > 1
        AS now_duplicate
FROM (
    SELECT p.*, coalesce(o.new_id::VARCHAR, org_id) AS org_after, coalesce(u.new_id::VARCHAR, user_id) AS user_after,
        o.new_id IS NOT NULL AS org_changed, u.new_id IS NOT NULL AS user_changed
    FROM parsed_posts p LEFT JOIN org_pairs o ON o.old_id = org_no LEFT JOIN user_pairs u ON u.old_id = user_no
)
QUALIFY org_changed OR user_changed
