WITH med AS (
    SELECT job_title_short, median(salary_year_avg) AS m FROM job_postings_fact GROUP BY job_title_short
), flags AS (
    SELECT f.job_id, f.company_id, f.job_title_short, f.salary_year_avg,
           CAST(coalesce(f.job_work_from_home, false) AS INTEGER) + CAST(coalesce(f.job_no_degree_mention, false) AS INTEGER)
           + CAST(coalesce(f.job_health_insurance, false) AS INTEGER)
           + CAST(coalesce(f.salary_year_avg IS NOT NULL AND f.salary_year_avg > md.m, false) AS INTEGER) AS opportunity_score
    FROM job_postings_fact f LEFT JOIN med md ON f.job_title_short IS NOT DISTINCT FROM md.job_title_short
), staging AS (
    SELECT *, CAST(opportunity_score AS INTEGER) AS score,
           CASE WHEN opportunity_score >= 3 THEN 'High' WHEN opportunity_score = 2 THEN 'Medium' ELSE 'Low' END AS opportunity_tier
    FROM flags
)
SELECT company_id, count(*) AS postings, avg(score) AS avg_score,
       avg(CASE WHEN opportunity_tier = 'High' THEN 1.0 ELSE 0.0 END) AS high_share
FROM staging WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) >= 20
