WITH states AS (
    SELECT email, file_id, row_idx, turn,
        coalesce(last_value(nullif(r.first_name, '') IGNORE NULLS) OVER so_far, o.first_name) AS given,
        coalesce(last_value(nullif(r.last_name, '') IGNORE NULLS) OVER so_far, o.last_name) AS family,
        r.nickname, region_no, json_array(o.nickname, o.first_name, o.last_name, o.home_region_id)::VARCHAR AS stored
    FROM loaded_user_records r LEFT JOIN email_owners o USING (email)
    WINDOW so_far AS (PARTITION BY email ORDER BY turn)
),
changes AS (
    SELECT * FROM (SELECT *, json_array(nickname, given, family, region_no)::VARCHAR AS state FROM states)
    QUALIFY state <> coalesce(lag(state) OVER (PARTITION BY email ORDER BY turn), stored)
)
SELECT email, row_number() OVER (PARTITION BY email ORDER BY turn) AS version, file_id, row_idx, nickname,
    given AS first_name, family AS last_name, region_no AS home_region_id,
    turn = max(turn) OVER (PARTITION BY email) AS is_current
FROM changes
