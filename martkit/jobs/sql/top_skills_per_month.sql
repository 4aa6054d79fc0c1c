WITH bm AS (
    SELECT b.skill_id, CAST(date_trunc('month', f.job_posted_date) AS DATE) AS month_start_date, b.job_id
    FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id WHERE f.job_posted_date IS NOT NULL
), counts AS (SELECT skill_id, month_start_date, count(*) AS postings FROM bm GROUP BY 1, 2), ranked AS (
    SELECT month_start_date, CAST(row_number() OVER (PARTITION BY month_start_date ORDER BY postings DESC, skill_id ASC) AS INTEGER) AS rank,
           skill_id, postings FROM counts
)
SELECT r.month_start_date, r.rank, r.skill_id, s.skills AS skill_name, r.postings
FROM ranked r LEFT JOIN skills_dim s ON r.skill_id = s.skill_id WHERE r.rank <= 10
