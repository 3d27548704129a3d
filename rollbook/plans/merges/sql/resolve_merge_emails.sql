SELECT request_id, (SELECT count(*) FROM listed_emails l WHERE l.request_id = r.request_id) AS listed_count,
    (SELECT count(DISTINCT id) FROM listed_emails l JOIN users ON email = piece
     WHERE l.request_id = r.request_id AND piece <> '') AS matched_count,
    (SELECT count(*) FROM users WHERE email = new_ref AND email <> '') AS survivor_matches,
    coalesce(problem, IF(request_id IN (SELECT request_id FROM user_pairs), 'accepted', 'conflict')) AS verdict,
    IF(problem IS NULL, new_id, NULL) AS new_id,
    (SELECT string_agg(old_id, ',' ORDER BY old_id) FROM resolved_pairs p WHERE p.request_id = r.request_id) AS old_ids
FROM user_requests r
