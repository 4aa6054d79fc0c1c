SELECT b.skill_id,
       CAST(year(f.job_posted_date) AS VARCHAR) || '-Q' || CAST(quarter(f.job_posted_date) AS VARCHAR) AS year_quarter,
       f.job_title_short,
       count(*) AS total_postings_count,
       CAST(count(*) FILTER (WHERE f.job_work_from_home = true) AS BIGINT) AS remote_postings_count
FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id
WHERE f.job_posted_date IS NOT NULL
GROUP BY 1, 2, 3
