SELECT job_title_short, job_country, count(salary_year_avg) AS salaried_postings, median(salary_year_avg) AS median_salary
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL GROUP BY 1, 2
