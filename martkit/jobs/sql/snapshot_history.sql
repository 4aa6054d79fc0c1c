WITH valid AS (
    SELECT * FROM posting_changes WHERE op IN ('insert', 'update', 'delete') AND job_id IS NOT NULL
), batches AS (
    SELECT 0 AS b, DATE '2025-05-01' AS day
    UNION ALL
    SELECT batch_id, greatest(DATE '2025-05-01', CAST(max(max(changed_at)) OVER (ORDER BY batch_id) AS DATE))
    FROM posting_changes GROUP BY batch_id
), decisive AS (
    SELECT b, v.* FROM batches JOIN valid v ON v.batch_id <= b
    QUALIFY row_number() OVER (PARTITION BY b, job_id ORDER BY changed_at DESC, change_id DESC) = 1
), postings AS (
    SELECT b, job_id, company_id, job_title_short, job_location, job_schedule_type, salary_year_avg, salary_hour_avg,
           job_work_from_home, job_no_degree_mention, job_health_insurance
    FROM batches CROSS JOIN job_postings_fact f WHERE NOT EXISTS (SELECT 1 FROM decisive d WHERE d.b = batches.b AND d.job_id = f.job_id)
    UNION ALL
    SELECT b, job_id, company_id, job_title_short, job_location, job_schedule_type, salary_year_avg, salary_hour_avg,
           job_work_from_home, job_no_degree_mention, job_health_insurance
    FROM decisive WHERE op <> 'delete'
), medians AS (
    SELECT b, job_title_short, median(salary_year_avg) AS m FROM postings GROUP BY b, job_title_short
), flags AS (
    SELECT p.*, coalesce(job_work_from_home, false) AS is_remote, coalesce(job_no_degree_mention, false) AS no_degree_required,
           coalesce(job_health_insurance, false) AS has_health_insurance, coalesce(salary_year_avg > m, false) AS pays_above_title_median
    FROM postings p JOIN medians d ON p.b = d.b AND p.job_title_short IS NOT DISTINCT FROM d.job_title_short
), scored AS (
    SELECT *, is_remote::INT + no_degree_required::INT + has_health_insurance::INT + pays_above_title_median::INT AS opportunity_score,
           CASE WHEN opportunity_score >= 3 THEN 'High' WHEN opportunity_score = 2 THEN 'Medium' ELSE 'Low' END AS opportunity_tier
    FROM flags
), jobs AS (
    SELECT DISTINCT job_id FROM scored
), numbered AS (
    SELECT b, day, row_number() OVER (ORDER BY b) AS n FROM batches
), states AS (
    SELECT j.job_id AS job, n.b AS batch, n.day, s.*,
           lag(opportunity_tier) OVER (PARTITION BY j.job_id ORDER BY n.n) AS before
    FROM jobs j CROSS JOIN numbered n LEFT JOIN scored s ON s.job_id = j.job_id AND s.b = n.b
), events AS (
    SELECT *, lead(day) OVER (PARTITION BY job ORDER BY batch) AS ended
    FROM states WHERE opportunity_tier IS DISTINCT FROM before
)
SELECT job_id, company_id, job_title_short, job_location, job_schedule_type, salary_year_avg, salary_hour_avg, is_remote,
       no_degree_required, has_health_insurance, pays_above_title_median, opportunity_score, opportunity_tier,
       CAST(batch AS BIGINT) AS from_batch, day AS valid_from, ended AS valid_to
FROM events WHERE opportunity_tier IS NOT NULL
