SELECT file_id, region_no AS region_id, region_no IN (SELECT id FROM orgs) AS org_exists, count(*) AS record_count
FROM user_records ANTI JOIN orgs ON id = region_no AND org_type = 'region'
WHERE region_no IS NOT NULL
GROUP BY file_id, region_no
