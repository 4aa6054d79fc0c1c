SELECT s.type AS skill_type, CAST(date_trunc('month', f.job_posted_date) AS DATE) AS month_start_date,
       count(DISTINCT b.job_id) AS postings, count(*) AS pair_rows
FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id
LEFT JOIN skills_dim s ON b.skill_id = s.skill_id
WHERE f.job_posted_date IS NOT NULL
GROUP BY 1, 2
