SELECT id AS old_id, first_value(id) OVER most_used AS new_id, name_key, links AS old_links,
    first_value(links) OVER most_used AS new_links
FROM (
    SELECT id, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS name_key,
        (SELECT count(*) FROM event_type_links WHERE event_type_id = id) AS links
    FROM lookups
    WHERE kind = 'event_type'
)
WHERE name_key <> ''
WINDOW most_used AS (PARTITION BY name_key ORDER BY links DESC, id)
QUALIFY old_id <> new_id
