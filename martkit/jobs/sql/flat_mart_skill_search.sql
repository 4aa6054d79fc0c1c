WITH names AS (
    SELECT b.job_id,
           bool_or(lower(trim(s.skills)) = 'sql') AS has_a,
           bool_or(lower(trim(s.skills)) = 'python') AS has_b
    FROM skills_job_dim b JOIN skills_dim s ON b.skill_id = s.skill_id GROUP BY b.job_id
)
SELECT f.job_id, f.job_title_short, c.name AS company_name
FROM job_postings_fact f JOIN names n ON f.job_id = n.job_id
LEFT JOIN company_dim c ON f.company_id = c.company_id
WHERE n.has_a AND n.has_b
