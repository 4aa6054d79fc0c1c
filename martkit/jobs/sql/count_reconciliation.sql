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
),
target AS (SELECT *, DATE '2025-05-01' AS snapshot_date FROM initial),
valid AS (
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
),
source_med AS (
    SELECT job_title_short, median(salary_year_avg) AS m FROM applied GROUP BY job_title_short
), source_flags AS (
    SELECT f.job_id, f.company_id, f.job_title_short, f.job_location, f.job_schedule_type,
           f.salary_year_avg, f.salary_hour_avg,
           coalesce(f.job_work_from_home, false) AS is_remote,
           coalesce(f.job_no_degree_mention, false) AS no_degree_required,
           coalesce(f.job_health_insurance, false) AS has_health_insurance,
           coalesce(f.salary_year_avg IS NOT NULL AND f.salary_year_avg > md.m, false) AS pays_above_title_median
    FROM applied f LEFT JOIN source_med md ON f.job_title_short IS NOT DISTINCT FROM md.job_title_short
), source_scored AS (
    SELECT *, CAST(CAST(is_remote AS INTEGER) + CAST(no_degree_required AS INTEGER)
                   + CAST(has_health_insurance AS INTEGER) + CAST(pays_above_title_median AS INTEGER) AS INTEGER)
              AS opportunity_score
    FROM source_flags
), source AS (
    SELECT *, CASE WHEN opportunity_score >= 3 THEN 'High' WHEN opportunity_score = 2 THEN 'Medium' ELSE 'Low' END
              AS opportunity_tier
    FROM source_scored
),
merged AS (
    SELECT coalesce(t.job_id, s.job_id) AS job_id,
           CASE WHEN t.job_id IS NOT NULL AND s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier THEN 'UPDATE'
                WHEN t.job_id IS NULL THEN 'INSERT' WHEN s.job_id IS NULL THEN 'DELETE' END AS merge_action,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.company_id ELSE t.company_id END AS company_id,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.job_title_short ELSE t.job_title_short END AS job_title_short,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.job_location ELSE t.job_location END AS job_location,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.job_schedule_type ELSE t.job_schedule_type END AS job_schedule_type,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.salary_year_avg ELSE t.salary_year_avg END AS salary_year_avg,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.salary_hour_avg ELSE t.salary_hour_avg END AS salary_hour_avg,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.is_remote ELSE t.is_remote END AS is_remote,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.no_degree_required ELSE t.no_degree_required END AS no_degree_required,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.has_health_insurance ELSE t.has_health_insurance END AS has_health_insurance,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.pays_above_title_median ELSE t.pays_above_title_median END AS pays_above_title_median,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.opportunity_score ELSE t.opportunity_score END AS opportunity_score,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN s.opportunity_tier ELSE t.opportunity_tier END AS opportunity_tier,
           CASE WHEN t.job_id IS NULL OR (s.job_id IS NOT NULL AND t.opportunity_tier <> s.opportunity_tier) THEN DATE '2025-07-01' ELSE t.snapshot_date END AS snapshot_date
    FROM target t FULL OUTER JOIN source s ON t.job_id = s.job_id
)
SELECT (SELECT count(*) FROM merged WHERE merge_action IS NULL OR merge_action <> 'DELETE') AS mart_row_count,
       (SELECT count(*) FROM source) AS staging_row_count
