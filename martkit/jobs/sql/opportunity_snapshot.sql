WITH initial_med AS (
    SELECT job_title_short, median(salary_year_avg) AS m FROM job_postings_fact GROUP BY job_title_short
), initial_flags AS (
    SELECT f.job_id, f.company_id, f.job_title_short, f.job_location, f.job_schedule_type,
           f.salary_year_avg, f.salary_hour_avg,
           coalesce(f.job_work_from_home, false) AS is_remote,
           coalesce(f.job_no_degree_mention, false) AS no_degree_required,
           coalesce(f.job_health_insurance, false) AS has_health_insurance,
           coalesce(f.salary_year_avg IS NOT NULL AND f.salary_year_avg > md.m, false) AS pays_above_title_median
    FROM job_postings_fact f LEFT JOIN initial_med md ON f.job_title_short IS NOT DISTINCT FROM md.job_title_short
), initial_scored AS (
    SELECT *, CAST(CAST(is_remote AS INTEGER) + CAST(no_degree_required AS INTEGER)
                   + CAST(has_health_insurance AS INTEGER) + CAST(pays_above_title_median AS INTEGER) AS INTEGER)
              AS opportunity_score
    FROM initial_flags
), initial AS (
    SELECT *, CASE WHEN opportunity_score >= 3 THEN 'High' WHEN opportunity_score = 2 THEN 'Medium' ELSE 'Low' END
              AS opportunity_tier
    FROM initial_scored
)
SELECT job_id, company_id, job_title_short, job_location, job_schedule_type, salary_year_avg, salary_hour_avg, is_remote, no_degree_required, has_health_insurance, pays_above_title_median, opportunity_score, opportunity_tier, DATE '2025-05-01' AS snapshot_date FROM initial
