SELECT request_id, side, row_number() OVER (PARTITION BY request_id ORDER BY id) AS id_rank, id, name, description
FROM (SELECT request_id, unnest(['from', 'into']) AS side, unnest([old_id, new_id]) AS id FROM type_pairs)
JOIN lookups USING (id)
WHERE kind = 'event_type'
