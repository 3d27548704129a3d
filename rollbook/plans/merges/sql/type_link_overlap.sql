SELECT request_id, kind, count(DISTINCT owner_id) AS owners_with_both, count(owner_id) AS link_pairs
FROM (SELECT request_id, unnest(['series', 'instance']) AS kind FROM type_pairs)
LEFT JOIN (
    SELECT request_id, a.kind, a.owner_id
    FROM type_pairs JOIN event_type_links a ON a.event_type_id = old_id
    JOIN event_type_links b ON b.event_type_id = new_id AND b.kind = a.kind AND b.owner_id = a.owner_id
) USING (request_id, kind)
GROUP BY ALL
