SELECT user_id AS user_before, CASE action WHEN 'keep' THEN user_id WHEN 'update' THEN new_id END AS user_after,
    kind, ref_id, org_id, name, action
FROM grant_fates
