WITH t AS (SELECT job_title_short, count(*) AS title_postings FROM job_postings_fact GROUP BY 1),
p AS (
    SELECT f.job_title_short, b.skill_id, count(*) AS postings
    FROM (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b JOIN job_postings_fact f ON b.job_id = f.job_id GROUP BY 1, 2
)
SELECT p.job_title_short, p.skill_id, p.postings, t.title_postings, p.postings / t.title_postings AS share
FROM p JOIN t ON p.job_title_short IS NOT DISTINCT FROM t.job_title_short
