WITH n AS (SELECT job_id, count(*) AS c FROM skills_job_dim GROUP BY job_id)
SELECT coalesce(n.c, 0) AS skill_count, count(*) AS postings
FROM job_postings_fact f LEFT JOIN n ON f.job_id = n.job_id GROUP BY 1
