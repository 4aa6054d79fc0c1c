WITH q AS (
    SELECT job_title_short, quantile_cont(salary_year_avg, 0.25) AS q1, quantile_cont(salary_year_avg, 0.75) AS q3
    FROM job_postings_fact WHERE salary_year_avg IS NOT NULL GROUP BY job_title_short
)
SELECT f.job_id, f.job_title_short, f.salary_year_avg, q.q1, q.q3
FROM job_postings_fact f JOIN q ON f.job_title_short IS NOT DISTINCT FROM q.job_title_short
WHERE f.salary_year_avg < q.q1 - 1.5 * (q.q3 - q.q1) OR f.salary_year_avg > q.q3 + 1.5 * (q.q3 - q.q1)
