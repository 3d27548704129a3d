SELECT *, (SELECT count(*) FROM event_instances e
           WHERE e.org_id = uploaded.org_id AND date_trunc('month', e.start_date) = uploaded.month) AS stored_instances
FROM (
    SELECT org_no AS org_id, date_trunc('month', day)::DATE AS month, count(DISTINCT file_id) AS file_count,
        count(DISTINCT instance_id) AS event_count, count(*) AS attendance_count, count(DISTINCT user_no) AS user_count,
        count(DISTINCT user_no) FILTER (post_type = 'Q') AS leader_count, count(DISTINCT location_no) AS location_count
    FROM loaded_posts
    GROUP BY 1, 2
) uploaded
