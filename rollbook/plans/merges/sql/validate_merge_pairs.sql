SELECT request_id, kind, old_id, new_id,
    coalesce(problem, IF(request_id IN (SELECT request_id FROM accepted_pairs), 'accepted', 'conflict')) AS verdict
FROM id_requests
