WITH m AS (
    SELECT f.job_title_short, b.skill_id, count(*) AS salaried_postings, median(f.salary_year_avg) AS median_salary
    FROM (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b JOIN job_postings_fact f ON b.job_id = f.job_id
    WHERE f.salary_year_avg IS NOT NULL AND f.job_title_short IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 20
), r AS (
    SELECT job_title_short, CAST(row_number() OVER (PARTITION BY job_title_short
             ORDER BY median_salary DESC, salaried_postings DESC, skill_id ASC) AS INTEGER) AS rank,
           skill_id, salaried_postings, median_salary FROM m
)
SELECT * FROM r WHERE rank <= 10
