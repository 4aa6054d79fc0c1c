WITH chosen AS (SELECT DISTINCT job_id FROM posting_changes WHERE op = 'update' AND batch_id = 1 AND job_id IS NOT NULL)
SELECT job_id, company_id, job_title_short, job_title, job_location, job_via, job_schedule_type,
       CASE WHEN job_id IN (SELECT job_id FROM chosen) THEN true ELSE job_work_from_home END AS job_work_from_home,
       search_location, job_posted_date, job_no_degree_mention,
       CASE WHEN job_id IN (SELECT job_id FROM chosen) THEN true ELSE job_health_insurance END AS job_health_insurance,
       job_country, salary_rate, salary_year_avg, salary_hour_avg
FROM job_postings_fact
