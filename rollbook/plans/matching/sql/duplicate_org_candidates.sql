WITH venues AS (
    SELECT DISTINCT org_id, location_id, nullif(lower(trim(orgs.name, :white_space)), '') AS folded
    FROM event_instances JOIN orgs ON orgs.id = org_id
),
crowds AS (
    SELECT org_id, list(DISTINCT user_id) AS people
    FROM attendance JOIN event_instances e ON e.id = event_instance_id WHERE NOT is_planned GROUP BY org_id
),
pairs AS (
    SELECT a.org_id AS org_a, b.org_id AS org_b, coalesce(a.folded = b.folded, false) AS same_name,
        count(*) AS shared_locations
    FROM venues a JOIN venues b ON a.location_id = b.location_id AND a.org_id < b.org_id
    GROUP BY ALL
)
SELECT org_a, org_b, shared_locations, coalesce(len(list_intersect(a.people, b.people)), 0) AS shared_users,
    IF(shared_users = 0, 0, shared_users / len(list_distinct(list_concat(a.people, b.people))))::DOUBLE AS overlap,
        same_name
FROM pairs LEFT JOIN crowds a ON a.org_id = org_a LEFT JOIN crowds b ON b.org_id = org_b
