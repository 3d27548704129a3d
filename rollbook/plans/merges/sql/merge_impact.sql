WITH counts AS (SELECT reference, id, count(*) AS n FROM merge_column_values GROUP BY ALL)
SELECT request_id, c.reference, request_id IN (SELECT request_id FROM accepted_pairs) AS accepted,
    coalesce(sum(o.n), 0)::BIGINT AS old_rows, coalesce(max(s.n), 0) AS survivor_rows
FROM resolved_pairs JOIN merge_columns c USING (kind)
LEFT JOIN counts o ON o.reference = c.reference AND o.id = old_id
LEFT JOIN counts s ON s.reference = c.reference AND s.id = new_id
GROUP BY request_id, c.reference
