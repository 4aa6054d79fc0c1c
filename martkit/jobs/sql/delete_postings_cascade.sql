SELECT job_id, skill_id FROM skills_job_dim
WHERE job_id NOT IN (SELECT job_id FROM posting_changes WHERE op = 'delete' AND job_id IS NOT NULL)
