-- The terms that the statements in the sql folders share.
WITH
-- Attendance uploads
post_cells AS (
    SELECT file_id, row_idx, uploaded_at, coalesce(COLUMNS(* EXCLUDE (file_id, row_idx, uploaded_at)), '') AS '\0'
    FROM post_rows
),
parsed_posts AS (
    SELECT *,
        coalesce(nullif(trim(name, :white_space), ''), 'Imported Event') AS event_name,
        trim(description, :white_space) AS event_description,
        TRY_CAST(regexp_extract(trim(COLUMNS('^(org|location|series|user)_id$'), :white_space), '^[+-]?[0-9]{1,18}$')
            AS BIGINT) AS '\1_no',
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date >= '0001'
            THEN TRY_CAST(start_date AS DATE) END AS day
    FROM post_cells
),
posts AS (
    SELECT *,
        min(row_idx) OVER (PARTITION BY file_id, org_id, location_id, series_id, start_date, start_time, event_name,
            event_description, backblast) AS first_row_idx,
        CASE WHEN trim(org_id, :white_space) IN ('', '#N/A') THEN 'org_id'
            WHEN trim(location_id, :white_space) IN ('', '#N/A') THEN 'location_id'
            WHEN trim(start_date, :white_space) IN ('', '#N/A') THEN 'start_date'
            WHEN trim(user_id, :white_space) IN ('', '#N/A') THEN 'user_id' END AS missing_cell,
        CASE WHEN org_no IS NOT NULL AND org_no NOT IN (SELECT id FROM orgs) THEN 'org_id'
            WHEN location_no IS NOT NULL AND location_no NOT IN (SELECT id FROM lookups WHERE kind = 'location')
                THEN 'location_id'
            WHEN series_no IS NOT NULL AND series_no NOT IN (SELECT id FROM lookups WHERE kind = 'series')
                THEN 'series_id'
            WHEN user_no IS NOT NULL AND user_no NOT IN (SELECT id FROM users) THEN 'user_id' END AS unknown_cell,
        CASE WHEN org_id <> '' AND org_no IS NULL THEN 'org_id'
            WHEN location_id <> '' AND location_no IS NULL THEN 'location_id'
            WHEN series_id <> '' AND series_no IS NULL THEN 'series_id'
            WHEN start_date <> '' AND day IS NULL THEN 'start_date'
            WHEN user_id <> '' AND user_no IS NULL THEN 'user_id' END AS malformed_cell
    FROM parsed_posts
),
upload_events AS (
    SELECT file_id, first_row_idx, org_id, location_id, series_id, start_date, start_time, event_name,
        event_description, backblast, org_no, location_no, series_no, day,
        count(*) AS record_count,
        count(*) FILTER (post_type = 'Q') AS q_count,
        count(*) FILTER (post_type = 'Co-Q') AS coq_count,
        CASE WHEN count(missing_cell) > 0 THEN 1
            WHEN max(times_listed) > 1 OR count(DISTINCT user_id) < count(*) THEN 2
            WHEN count(*) FILTER (post_type = 'Q') <> 1 THEN 3
            WHEN count(unknown_cell) > 0 THEN 4
            WHEN count(malformed_cell) > 0 THEN 5
            ELSE 6 END AS check_no
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY file_id, org_id, location_id, series_id, start_date, name, user_id)
                AS times_listed
        FROM posts
    )
    GROUP BY ALL
),
check_names (check_no, verdict) AS (
    VALUES (1, 'required'), (2, 'duplicate'), (3, 'leader'), (4, 'unknown_id'), (5, 'bad_value'), (6, 'loaded')
),
file_verdicts AS (
    SELECT file_id, arg_min(verdict, check_no) AS verdict
    FROM upload_events JOIN check_names USING (check_no) GROUP BY 1
),
loaded_files AS (
    SELECT file_id,
        (sum(max(row_idx) - min(row_idx) + 1) OVER (ORDER BY file_id) - max(row_idx))::BIGINT AS id_shift
    FROM post_rows JOIN file_verdicts USING (file_id)
    WHERE verdict = 'loaded'
    GROUP BY file_id
),
taken_instance_ids AS (
    SELECT id FROM event_instances UNION SELECT event_instance_id FROM attendance
    UNION SELECT owner_id FROM event_type_links WHERE kind = 'instance' UNION SELECT 0
),
taken_attendance_ids AS (SELECT id FROM attendance UNION SELECT attendance_id
FROM attendance_type_links UNION SELECT 0),
loaded_events AS (
    SELECT *, (SELECT max(id) FROM taken_instance_ids) + id_shift + first_row_idx AS instance_id
    FROM upload_events JOIN loaded_files USING (file_id)
),
loaded_posts AS (
    SELECT *, (SELECT max(id) FROM taken_instance_ids) + id_shift + first_row_idx AS instance_id,
        (SELECT max(id) FROM taken_attendance_ids) + id_shift + row_idx AS attendance_id,
        CASE post_type WHEN 'Q' THEN 2 WHEN 'Co-Q' THEN 3 END::BIGINT AS attendance_type_id
    FROM posts JOIN loaded_files USING (file_id)
),
file_versions AS (
    SELECT file_id, max(file_id) OVER alike AS latest_file_id,
        places = arg_max(places, file_id) OVER alike AS is_current
    FROM (
        SELECT file_id,
            list([row_idx::VARCHAR, start_date, start_time, name, description, backblast, user_id, post_type]
                ORDER BY row_idx) AS content,
            list([org_no, location_no, series_no] ORDER BY row_idx)::VARCHAR AS places
        FROM loaded_posts
        GROUP BY file_id
    )
    WINDOW alike AS (PARTITION BY content)
),

-- User uploads
user_records AS (
    SELECT *,
        TRY_CAST(regexp_extract(trim(home_region_id, :white_space), '^[+-]?[0-9]{1,18}$') AS BIGINT) AS region_no,
        CASE WHEN '' IN (nickname, email, home_region_id) THEN 1
            WHEN region_no IS NULL THEN 2
            WHEN region_no NOT IN (SELECT id FROM orgs WHERE org_type = 'region') THEN 3
            ELSE 4 END AS check_no,
        row_number() OVER (ORDER BY file_id, row_idx) AS turn
    FROM (
        SELECT file_id, row_idx, coalesce(COLUMNS(* EXCLUDE (file_id, row_idx, uploaded_at, id)), '') AS '\0'
        FROM user_rows
    )
),
loaded_user_records AS (SELECT * FROM user_records QUALIFY min(check_no) OVER (PARTITION BY file_id) = 4),
email_owners AS (SELECT * FROM users QUALIFY id = min(id) OVER (PARTITION BY email)),
taken_user_ids AS (
    SELECT id FROM users UNION SELECT user_id FROM attendance UNION SELECT user_id FROM slack_users
    UNION SELECT user_id FROM user_grants UNION SELECT 0
),
uploaded_users AS (
    SELECT r.email, o.id AS stored_id, min(turn) AS first_turn,
        last(r.nickname ORDER BY turn) AS nickname,
        last(r.first_name ORDER BY turn) FILTER (r.first_name <> '') AS first_name,
        last(r.last_name ORDER BY turn) FILTER (r.last_name <> '') AS last_name,
        last(region_no ORDER BY turn) AS home_region_id,
        coalesce(o.id, (SELECT max(id) FROM taken_user_ids)
            + row_number() OVER (PARTITION BY o.id IS NULL ORDER BY min(turn))) AS user_id
    FROM loaded_user_records r LEFT JOIN email_owners o USING (email)
    GROUP BY r.email, o.id
),

-- Merge requests
listed_emails AS (
    SELECT request_id, piece, (SELECT count(*) FROM users WHERE email = piece AND piece <> '') AS owners,
        (SELECT min(id) FROM users WHERE email = piece) AS old_id
    FROM (SELECT request_id, unnest(string_split(old_ref, ',')) AS piece FROM merge_requests
          WHERE kind = 'user' AND old_ref <> '')
),
user_requests AS (
    SELECT r.*, (SELECT min(id) FROM users WHERE email = new_ref) AS new_id,
        CASE WHEN coalesce(old_ref, '') = '' OR coalesce(new_ref, '') = '' THEN 'missing'
            WHEN request_id IN (SELECT request_id FROM listed_emails GROUP BY request_id, piece, owners
                                HAVING owners <> 1 OR count(*) > 1) THEN 'old_mismatch'
            WHEN (SELECT count(*) FROM users WHERE email = new_ref) <> 1 THEN 'survivor_mismatch'
            WHEN list_contains(string_split(old_ref, ','), new_ref) THEN 'self_merge' END AS problem
    FROM merge_requests r
    WHERE kind = 'user'
),
mergeable_ids AS (SELECT 'org' AS kind, id FROM orgs UNION ALL SELECT kind, id FROM lookups WHERE kind = 'event_type'),
id_requests AS (
    SELECT r.*,
        CASE WHEN coalesce(old_ref, '') = '' OR coalesce(new_ref, '') = '' THEN 'missing'
            WHEN old_id IS NULL OR new_id IS NULL THEN 'not_integer'
            WHEN kind = 'event_type' AND old_id = new_id THEN 'same_id'
            WHEN NOT EXISTS (FROM mergeable_ids m WHERE m.kind = r.kind AND m.id = old_id) THEN 'unknown_old'
            WHEN NOT EXISTS (FROM mergeable_ids m WHERE m.kind = r.kind AND m.id = new_id) THEN 'unknown_new'
            WHEN old_id = new_id THEN 'same_id' END AS problem
    FROM (
        SELECT *, TRY_CAST(CASE kind
            WHEN 'org' THEN regexp_extract(trim(COLUMNS('(old|new)_ref'), :white_space), '^[+-]?[0-9]{1,18}$')
            ELSE regexp_extract(COLUMNS('(old|new)_ref'), '^[0-9]{1,18}$') END AS BIGINT) AS '\1_id'
        FROM merge_requests
        WHERE kind IN ('org', 'event_type')
    ) r
),
resolved_pairs AS (
    SELECT request_id, kind, requested_at, old_id, new_id FROM id_requests WHERE problem IS NULL
    UNION ALL
    SELECT request_id, kind, requested_at, old_id, new_id
    FROM user_requests JOIN listed_emails USING (request_id) WHERE problem IS NULL
),
accepted_pairs AS (
    SELECT * FROM resolved_pairs
    WHERE request_id NOT IN (
        SELECT a.request_id
        FROM resolved_pairs a JOIN (SELECT request_id, kind, unnest([old_id, new_id]) AS id FROM resolved_pairs) b
            ON a.kind = b.kind AND a.old_id = b.id AND a.request_id <> b.request_id
    )
),
request_verdicts AS (
    SELECT request_id, kind,
        CASE WHEN request_id IN (SELECT request_id FROM accepted_pairs) THEN 'merged'
            WHEN request_id IN (SELECT request_id FROM resolved_pairs) THEN 'conflict' ELSE 'invalid' END AS verdict
    FROM merge_requests
),
user_pairs AS (SELECT request_id, old_id, new_id FROM accepted_pairs WHERE kind = 'user'),
org_pairs AS (SELECT request_id, old_id, new_id FROM accepted_pairs WHERE kind = 'org'),
type_pairs AS (SELECT request_id, old_id, new_id FROM accepted_pairs WHERE kind = 'event_type'),

-- What the accepted merges do to each row
attendance_fates AS (
    SELECT a.*, request_id, new_id,
        CASE WHEN new_id IS NULL THEN 'keep'
            WHEN EXISTS (FROM attendance s WHERE s.user_id = new_id AND s.event_instance_id = a.event_instance_id
                         AND s.is_planned) THEN 'delete_planned'
            WHEN EXISTS (FROM attendance s WHERE s.user_id = new_id AND s.event_instance_id = a.event_instance_id
                         AND NOT s.is_planned) THEN 'delete_unplanned'
            ELSE 'update' END AS action
    FROM attendance a LEFT JOIN user_pairs ON a.user_id = old_id
),
merged_attendance AS (
    SELECT id, event_instance_id, coalesce(new_id, user_id) AS user_id, is_planned
    FROM attendance_fates WHERE action IN ('keep', 'update')
),
grant_fates AS (
    SELECT g.*, request_id, new_id,
        CASE WHEN new_id IS NULL THEN 'keep'
            WHEN g.kind = 'role' AND EXISTS (FROM user_grants s WHERE s.user_id = new_id AND s.kind = 'role'
                                             AND s.ref_id = g.ref_id AND s.org_id = g.org_id) THEN 'delete'
            ELSE 'update' END AS action
    FROM user_grants g LEFT JOIN user_pairs ON g.user_id = old_id
),
merged_grants AS (
    SELECT coalesce(new_id, user_id) AS user_id, kind, ref_id, org_id, name FROM grant_fates WHERE action <> 'delete'
),
merged_slack_users AS (SELECT s.* FROM slack_users s ANTI JOIN user_pairs ON user_id = old_id),
merged_users AS (SELECT u.* FROM users u ANTI JOIN user_pairs ON id = old_id),
type_link_fates AS (
    SELECT l.*, p.request_id, p.new_id,
        CASE WHEN p.new_id IS NULL THEN 'keep'
            WHEN EXISTS (
                FROM event_type_links s LEFT JOIN type_pairs earlier ON s.event_type_id = earlier.old_id
                WHERE s.kind = l.kind AND s.owner_id = l.owner_id
                    AND (s.event_type_id = p.new_id OR (earlier.new_id = p.new_id
                        AND earlier.request_id < p.request_id))
            ) THEN 'delete'
            ELSE 'update' END AS action
    FROM event_type_links l LEFT JOIN type_pairs p ON l.event_type_id = p.old_id
),
org_memberships AS (SELECT home_region_id AS org_id FROM users UNION ALL SELECT org_id FROM user_grants),
merge_columns (kind, reference) AS (
    VALUES ('user', 'attendance.user_id'), ('user', 'slack_users.user_id'), ('user', 'user_grants.user_id'),
        ('org', 'event_instances.org_id'), ('org', 'lookups.org_id'), ('org', 'users.home_region_id'),
        ('org', 'user_grants.org_id'), ('event_type', 'event_type_links.event_type_id')
),
merge_column_values (reference, id) AS (
    SELECT 'attendance.user_id', user_id FROM attendance
    UNION ALL SELECT 'slack_users.user_id', user_id FROM slack_users
    UNION ALL SELECT 'user_grants.user_id', user_id FROM user_grants
    UNION ALL SELECT 'event_instances.org_id', org_id FROM event_instances
    UNION ALL SELECT 'lookups.org_id', org_id FROM lookups WHERE kind = 'series'
    UNION ALL SELECT 'users.home_region_id', home_region_id FROM users
    UNION ALL SELECT 'user_grants.org_id', org_id FROM user_grants
    UNION ALL SELECT 'event_type_links.event_type_id', event_type_id FROM event_type_links
),
credited_attendance AS (
    SELECT *, id IN (SELECT attendance_id FROM attendance_type_links WHERE attendance_type_id = 2) AS is_q,
        id IN (SELECT attendance_id FROM attendance_type_links WHERE attendance_type_id = 3) AS is_coq
    FROM attendance
),

-- Links followed over any distance
merge_pointers AS (SELECT kind, old_id, arg_min(new_id, request_id) AS next_id FROM resolved_pairs GROUP BY ALL),
merge_chains AS (
    WITH RECURSIVE walk AS (
        SELECT kind, old_id, next_id AS reached, [old_id] AS visited FROM merge_pointers
        UNION ALL
        SELECT w.kind, w.old_id, p.next_id, list_append(visited, reached)
        FROM walk w JOIN merge_pointers p ON p.kind = w.kind AND p.old_id = reached
        WHERE NOT list_contains(visited, reached)
    )
    SELECT kind, old_id, next_id, reached AS final_id, len(visited) AS hops, reached IS NULL AS in_cycle
    FROM merge_pointers
    LEFT JOIN (SELECT w.* FROM walk w ANTI JOIN merge_pointers p ON p.kind = w.kind AND p.old_id = reached)
        USING (kind, old_id)
),
user_handles AS (
    SELECT id, 'email' AS sort, lower(trim(email, :white_space)) AS handle FROM users
    UNION SELECT id, 'email', lower(trim(s.email, :white_space)) FROM slack_users s JOIN users ON id = user_id
    UNION SELECT id, 'chat', slack_id FROM slack_users JOIN users ON id = user_id
),
user_clusters AS (
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.id AS a, b.id AS b FROM user_handles a JOIN user_handles b USING (sort, handle)
        WHERE handle <> '' AND a.id <> b.id
    ),
    reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
    SELECT a AS user_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
)
