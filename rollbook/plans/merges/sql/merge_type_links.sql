SELECT kind, owner_id, event_type_id AS type_before,
    CASE action WHEN 'keep' THEN event_type_id WHEN 'update' THEN new_id END AS type_after, action
FROM type_link_fates
