WITH per_job AS (SELECT job_id, count(*) AS skill_rows FROM skills_job_dim GROUP BY job_id)
SELECT f.job_id, 'null_month' AS problem, p.skill_rows
FROM job_postings_fact f JOIN per_job p USING (job_id) WHERE f.job_posted_date IS NULL
UNION ALL
SELECT f.job_id, 'null_title', p.skill_rows
FROM job_postings_fact f JOIN per_job p USING (job_id) WHERE f.job_title_short IS NULL
