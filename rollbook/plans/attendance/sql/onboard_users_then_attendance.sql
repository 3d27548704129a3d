WITH directory AS (
    SELECT email, id, false AS is_new FROM email_owners
    UNION ALL SELECT email, user_id, true FROM uploaded_users WHERE stored_id IS NULL
),
filled AS (
    SELECT p.*, d.id AS filled_id, is_new, coalesce(d.id::VARCHAR, user_id) AS person
    FROM posts p LEFT JOIN (SELECT * FROM directory WHERE contains(email, '@')) d ON d.email = p.user_id
),
counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY file_id, org_id, location_id, series_id, start_date, name, person) AS times_listed,
        count(*) OVER (PARTITION BY file_id, first_row_idx, person) AS times_in_event,
        count(*) FILTER (post_type = 'Q') OVER (PARTITION BY file_id, first_row_idx) AS leaders
    FROM filled
)
SELECT file_id,
    CASE WHEN count(missing_cell) > 0 THEN 'required'
        WHEN bool_or(times_listed > 1 OR times_in_event > 1) THEN 'duplicate'
        WHEN bool_or(leaders <> 1) THEN 'leader'
        WHEN count(unknown_cell) > 0 THEN 'unknown_id'
        WHEN count(malformed_cell) FILTER (malformed_cell <> 'user_id' OR filled_id IS NULL) > 0 THEN 'bad_value'
        ELSE 'loaded' END AS verdict,
    count(*) AS record_count, count(filled_id) AS replaced_count,
    count(DISTINCT filled_id) FILTER (is_new) AS new_user_count
FROM counted
GROUP BY file_id
