WITH valid AS (
    SELECT * FROM posting_changes WHERE op IN ('insert', 'update', 'delete') AND job_id IS NOT NULL
),
decisive AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM valid
    ) WHERE rn = 1
),
applied AS (
    SELECT job_id, company_id, job_title_short, job_title, job_location, job_via, job_schedule_type, job_work_from_home, search_location, job_posted_date, job_no_degree_mention, job_health_insurance, job_country, salary_rate, salary_year_avg, salary_hour_avg FROM job_postings_fact WHERE job_id NOT IN (SELECT job_id FROM decisive)
    UNION ALL
    SELECT job_id, company_id, job_title_short, job_title, job_location, job_via, job_schedule_type, job_work_from_home, search_location, job_posted_date, job_no_degree_mention, job_health_insurance, job_country, salary_rate, salary_year_avg, salary_hour_avg FROM decisive WHERE op <> 'delete'
)
SELECT * FROM applied
