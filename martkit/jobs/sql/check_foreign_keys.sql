SELECT 'job_postings_fact.company_id' AS reference, f.company_id AS key_value, count(*) AS row_count
FROM job_postings_fact f
WHERE f.company_id IS NOT NULL AND f.company_id NOT IN (SELECT company_id FROM company_dim WHERE company_id IS NOT NULL)
GROUP BY f.company_id
UNION ALL
SELECT 'skills_job_dim.job_id', b.job_id, count(*)
FROM skills_job_dim b
WHERE b.job_id IS NOT NULL AND b.job_id NOT IN (SELECT job_id FROM job_postings_fact WHERE job_id IS NOT NULL)
GROUP BY b.job_id
UNION ALL
SELECT 'skills_job_dim.skill_id', b.skill_id, count(*)
FROM skills_job_dim b
WHERE b.skill_id IS NOT NULL AND b.skill_id NOT IN (SELECT skill_id FROM skills_dim WHERE skill_id IS NOT NULL)
GROUP BY b.skill_id
