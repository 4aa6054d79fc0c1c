WITH bm AS (
    SELECT b.skill_id, CAST(date_trunc('month', f.job_posted_date) AS DATE) AS month_start_date, b.job_id
    FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id WHERE f.job_posted_date IS NOT NULL
), counts AS (SELECT skill_id, month_start_date, count(*) AS postings FROM bm GROUP BY 1, 2)
SELECT c.skill_id, c.month_start_date, c.postings, coalesce(p.postings, 0) AS prev_month_postings,
       c.postings - coalesce(p.postings, 0) AS change
FROM counts c LEFT JOIN counts p
  ON c.skill_id = p.skill_id AND p.month_start_date = CAST(c.month_start_date - INTERVAL 1 MONTH AS DATE)
