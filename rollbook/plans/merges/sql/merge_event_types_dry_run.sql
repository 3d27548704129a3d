SELECT kind, owner_id, event_type_id, count(*) FILTER (NOT merged) AS rows_before,
    count(*) FILTER (merged) AS rows_after
FROM (
    SELECT false AS merged, kind, owner_id, event_type_id FROM event_type_links
    UNION ALL
    SELECT true, kind, owner_id, coalesce(new_id, event_type_id) FROM type_link_fates WHERE action <> 'delete'
)
GROUP BY ALL
HAVING rows_before <> rows_after
