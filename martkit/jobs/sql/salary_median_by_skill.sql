SELECT b.skill_id, s.skills AS skill_name, count(*) AS salaried_postings, median(f.salary_year_avg) AS median_salary
FROM (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b JOIN job_postings_fact f ON b.job_id = f.job_id
LEFT JOIN skills_dim s ON b.skill_id = s.skill_id
WHERE f.salary_year_avg IS NOT NULL
GROUP BY b.skill_id, s.skills
