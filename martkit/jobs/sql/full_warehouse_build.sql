WITH key_problems AS (
    SELECT 1 FROM company_dim GROUP BY company_id HAVING count(*) > 1 OR company_id IS NULL
    UNION ALL SELECT 1 FROM skills_dim GROUP BY skill_id HAVING count(*) > 1 OR skill_id IS NULL
    UNION ALL SELECT 1 FROM job_postings_fact GROUP BY job_id HAVING count(*) > 1 OR job_id IS NULL
    UNION ALL SELECT 1 FROM skills_job_dim GROUP BY job_id, skill_id
              HAVING count(*) > 1 OR job_id IS NULL OR skill_id IS NULL
    UNION ALL SELECT 1 FROM job_postings_fact f WHERE f.company_id IS NOT NULL
              AND f.company_id NOT IN (SELECT company_id FROM company_dim WHERE company_id IS NOT NULL)
    UNION ALL SELECT 1 FROM skills_job_dim b
              WHERE b.job_id NOT IN (SELECT job_id FROM job_postings_fact WHERE job_id IS NOT NULL)
    UNION ALL SELECT 1 FROM skills_job_dim b
              WHERE b.skill_id NOT IN (SELECT skill_id FROM skills_dim WHERE skill_id IS NOT NULL)
), months AS (
    SELECT DISTINCT CAST(date_trunc('month', job_posted_date) AS DATE) AS m FROM job_postings_fact
), demand AS (
    SELECT b.skill_id, CAST(date_trunc('month', f.job_posted_date) AS DATE) AS m, f.job_title_short AS t
    FROM skills_job_dim b JOIN job_postings_fact f ON b.job_id = f.job_id GROUP BY 1, 2, 3
), state AS (
    SELECT NOT EXISTS (SELECT 1 FROM key_problems) AS load_ok,
           NOT EXISTS (SELECT 1 FROM months WHERE m IS NULL)
           AND NOT EXISTS (SELECT 1 FROM demand WHERE m IS NULL OR t IS NULL) AS skills_ok,
           (SELECT count(*) FROM job_postings_fact) AS postings
), steps AS (
    SELECT 'create_tables_dw' AS step_name, NULL::VARCHAR AS table_name, 'SUCCESS' AS status,
           NULL::BIGINT AS rows_affected, false AS has_error FROM state
    UNION ALL
    SELECT 'load_schema_dw', 'fact_job_postings', CASE WHEN load_ok THEN 'SUCCESS' ELSE 'FAILED' END,
           CASE WHEN load_ok THEN postings END, NOT load_ok FROM state
    UNION ALL
    SELECT 'flat_mart', 'flat_mart.job_postings', 'SUCCESS', postings, false FROM state WHERE load_ok
    UNION ALL
    SELECT 'skills_mart', t.name, CASE WHEN skills_ok THEN 'SUCCESS' ELSE 'FAILED' END,
           CASE WHEN skills_ok THEN t.n END, NOT skills_ok
    FROM state, (
        SELECT 'skills_mart.dim_skills' AS name, (SELECT count(*) FROM skills_dim) AS n
        UNION ALL SELECT 'skills_mart.dim_date_month', (SELECT count(*) FROM months)
        UNION ALL SELECT 'skills_mart.fact_skill_demand_monthly', (SELECT count(*) FROM demand)
    ) t
    WHERE load_ok
    UNION ALL
    SELECT 'opportunity_mart', 'opportunity_mart.snapshot_job_opportunity', 'SUCCESS', postings, false
    FROM state WHERE load_ok AND skills_ok
    UNION ALL
    SELECT 'update_opportunity_mart', t.name, 'SUCCESS', postings, false
    FROM state, (SELECT 'staging_job_opportunities' AS name
                 UNION ALL SELECT 'opportunity_mart.snapshot_job_opportunity') t
    WHERE load_ok AND skills_ok
)
SELECT * FROM steps
