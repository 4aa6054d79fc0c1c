SELECT job_title_short,
       median(salary_year_avg) AS median_salary,
       count(*) AS posting_count,
       count(salary_year_avg) AS salaried_count
FROM job_postings_fact
GROUP BY job_title_short
