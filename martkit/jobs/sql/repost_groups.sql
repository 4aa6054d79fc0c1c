WITH g AS (
    SELECT company_id, job_title_short, job_title, job_location, job_via, job_schedule_type, job_work_from_home, search_location, job_no_degree_mention, job_health_insurance, job_country, salary_rate, salary_year_avg, salary_hour_avg, min(job_id) AS group_first_job_id, count(*) AS group_size
    FROM job_postings_fact GROUP BY ALL HAVING count(*) >= 2
)
SELECT f.job_id, g.group_first_job_id, g.group_size, f.job_id = g.group_first_job_id AS is_first
FROM job_postings_fact f JOIN g ON f.company_id IS NOT DISTINCT FROM g.company_id AND f.job_title_short IS NOT DISTINCT FROM g.job_title_short AND f.job_title IS NOT DISTINCT FROM g.job_title AND f.job_location IS NOT DISTINCT FROM g.job_location AND f.job_via IS NOT DISTINCT FROM g.job_via AND f.job_schedule_type IS NOT DISTINCT FROM g.job_schedule_type AND f.job_work_from_home IS NOT DISTINCT FROM g.job_work_from_home AND f.search_location IS NOT DISTINCT FROM g.search_location AND f.job_no_degree_mention IS NOT DISTINCT FROM g.job_no_degree_mention AND f.job_health_insurance IS NOT DISTINCT FROM g.job_health_insurance AND f.job_country IS NOT DISTINCT FROM g.job_country AND f.salary_rate IS NOT DISTINCT FROM g.salary_rate AND f.salary_year_avg IS NOT DISTINCT FROM g.salary_year_avg AND f.salary_hour_avg IS NOT DISTINCT FROM g.salary_hour_avg
