WITH companies AS (
    SELECT company_id, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name FROM company_dim
), company_map AS (
    SELECT company_id, CASE WHEN name <> '' THEN min(company_id) OVER (PARTITION BY name) ELSE company_id END AS stays FROM companies
), skill_names AS (
    SELECT skill_id, lower(regexp_replace(skills, '^\s+|\s+$', '', 'g')) AS name FROM skills_dim
), skill_map AS (
    SELECT skill_id, CASE WHEN name <> '' THEN min(skill_id) OVER (PARTITION BY name) ELSE skill_id END AS stays FROM skill_names
), postings AS (
    SELECT f.* REPLACE (coalesce(m.stays, f.company_id) AS company_id) FROM job_postings_fact f LEFT JOIN company_map m ON f.company_id = m.company_id
), merged AS (
    SELECT *, min(job_id) OVER (PARTITION BY company_id, job_title_short, job_title, job_location, job_via, job_schedule_type, job_work_from_home, search_location, job_no_degree_mention, job_health_insurance, job_country, salary_rate, salary_year_avg, salary_hour_avg) AS stays FROM postings
), skills AS (
    SELECT p.stays, list_sort(list_distinct(list(coalesce(m.stays, b.skill_id)))) AS skill_ids
    FROM merged p JOIN skills_job_dim b ON b.job_id = p.job_id LEFT JOIN skill_map m ON m.skill_id = b.skill_id GROUP BY p.stays
)
SELECT m.stays AS job_id, any_value(m.company_id) AS company_id, coalesce(any_value(s.skill_ids), []) AS skill_ids,
       min(m.job_posted_date) AS first_posted, max(m.job_posted_date) AS last_posted, count(*) AS merged_postings
FROM merged m LEFT JOIN skills s ON s.stays = m.stays
GROUP BY m.stays
