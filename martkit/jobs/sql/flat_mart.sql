WITH nested AS (
    SELECT b.job_id,
           list({'skill_type': s.type, 'skill_name': s.skills}
                ORDER BY s.type ASC NULLS FIRST, s.skills ASC NULLS FIRST) AS skills_and_types
    FROM skills_job_dim b LEFT JOIN skills_dim s ON b.skill_id = s.skill_id
    GROUP BY b.job_id
)
SELECT f.job_id, f.company_id, f.job_title_short, f.job_title AS job_title_long, f.job_location, f.job_via,
       f.job_schedule_type, f.job_work_from_home, f.search_location, f.job_posted_date,
       f.job_no_degree_mention, f.job_health_insurance, f.job_country, f.salary_rate,
       f.salary_year_avg, f.salary_hour_avg,
       c.company_id AS company_id_1, c.name AS company_name,
       coalesce(n.skills_and_types, [{'skill_type': NULL::VARCHAR, 'skill_name': NULL::VARCHAR}]) AS skills_and_types
FROM job_postings_fact f
LEFT JOIN nested n ON f.job_id = n.job_id
LEFT JOIN company_dim c ON f.company_id = c.company_id
