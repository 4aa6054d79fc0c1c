SELECT b.skill_id,
       CAST(date_trunc('month', f.job_posted_date) AS DATE) AS month_start_date,
       f.job_title_short,
       CAST(count(*) AS INTEGER) AS total_postings_count,
       CAST(count(*) FILTER (WHERE f.job_work_from_home = false) AS INTEGER) AS onsite_postings_count,
       CAST(count(*) FILTER (WHERE f.job_work_from_home = true) AS INTEGER) AS remote_postings_count,
       CAST(count(*) FILTER (WHERE f.job_health_insurance = true) AS INTEGER) AS health_insurance_postings_count,
       CAST(count(*) FILTER (WHERE f.job_no_degree_mention = true) AS INTEGER) AS no_degree_mention_postings_count
FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id
GROUP BY 1, 2, 3
