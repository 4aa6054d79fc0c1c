WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', job_posted_date) AS DATE) AS m FROM job_postings_fact
), demand AS (
    SELECT b.skill_id, CAST(date_trunc('month', f.job_posted_date) AS DATE) AS m, f.job_title_short AS t
    FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id
    GROUP BY 1, 2, 3
)
SELECT 'skills_mart.dim_skills' AS table_name, count(*) AS row_count,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM skills_dim GROUP BY skill_id
                                         HAVING count(*) > 1 OR skill_id IS NULL)) AS key_violations
FROM skills_dim
UNION ALL
SELECT 'skills_mart.dim_date_month', count(*), (SELECT count(*) FROM months WHERE m IS NULL) FROM months
UNION ALL
SELECT 'skills_mart.fact_skill_demand_monthly', count(*),
       (SELECT count(*) FROM demand WHERE skill_id IS NULL OR m IS NULL OR t IS NULL)
       + (SELECT count(*) FROM demand d
          WHERE d.skill_id IS NOT NULL AND d.m IS NOT NULL
            AND (d.skill_id NOT IN (SELECT skill_id FROM skills_dim WHERE skill_id IS NOT NULL)
                 OR d.m NOT IN (SELECT m FROM months WHERE m IS NOT NULL)))
FROM demand
