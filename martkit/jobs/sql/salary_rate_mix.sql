SELECT job_title_short, salary_rate, count(*) AS postings, count(salary_year_avg) AS with_year_salary,
       count(salary_hour_avg) AS with_hour_salary
FROM job_postings_fact GROUP BY 1, 2
