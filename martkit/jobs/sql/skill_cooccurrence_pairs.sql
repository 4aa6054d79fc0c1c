WITH s AS (SELECT DISTINCT job_id, skill_id FROM skills_job_dim)
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS postings
FROM s a JOIN s b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
GROUP BY 1, 2 HAVING count(*) >= 5
