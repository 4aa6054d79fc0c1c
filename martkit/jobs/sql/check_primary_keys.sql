SELECT 'company_dim' AS table_name, coalesce(CAST(company_id AS VARCHAR), 'NULL') AS key_text, count(*) AS row_count
FROM company_dim GROUP BY company_id HAVING count(*) > 1 OR company_id IS NULL
UNION ALL
SELECT 'skills_dim', coalesce(CAST(skill_id AS VARCHAR), 'NULL'), count(*)
FROM skills_dim GROUP BY skill_id HAVING count(*) > 1 OR skill_id IS NULL
UNION ALL
SELECT 'job_postings_fact', coalesce(CAST(job_id AS VARCHAR), 'NULL'), count(*)
FROM job_postings_fact GROUP BY job_id HAVING count(*) > 1 OR job_id IS NULL
UNION ALL
SELECT 'skills_job_dim',
       coalesce(CAST(job_id AS VARCHAR), 'NULL') || ',' || coalesce(CAST(skill_id AS VARCHAR), 'NULL'),
       count(*)
FROM skills_job_dim GROUP BY job_id, skill_id HAVING count(*) > 1 OR job_id IS NULL OR skill_id IS NULL
