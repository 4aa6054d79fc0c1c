WITH new_postings AS (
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
), new_bridge AS (
    WITH valid AS (
        SELECT * FROM posting_changes WHERE op IN ('insert', 'update', 'delete') AND job_id IS NOT NULL
    ),
    decisive AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM valid
        ) WHERE rn = 1
    ),
    last_list AS (
        SELECT * FROM (
            SELECT job_id, changed_at, change_id, skill_ids,
                   row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) AS rn
            FROM valid WHERE op <> 'delete' AND skill_ids IS NOT NULL
        ) WHERE rn = 1
    ), last_del AS (
        SELECT * FROM (
            SELECT job_id, changed_at, change_id,
                   row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) AS rn
            FROM valid WHERE op = 'delete'
        ) WHERE rn = 1
    ), decision AS (
        SELECT d.job_id,
               CASE WHEN l.job_id IS NOT NULL AND (x.job_id IS NULL OR l.changed_at > x.changed_at
                         OR (l.changed_at = x.changed_at AND l.change_id > x.change_id)) THEN 'list'
                    WHEN x.job_id IS NOT NULL THEN 'none' ELSE 'keep' END AS src,
               l.skill_ids
        FROM decisive d LEFT JOIN last_list l ON d.job_id = l.job_id LEFT JOIN last_del x ON d.job_id = x.job_id
        WHERE d.op <> 'delete'
    )
    SELECT b.job_id, b.skill_id FROM skills_job_dim b
    WHERE b.job_id NOT IN (SELECT job_id FROM valid) AND b.job_id IN (SELECT job_id FROM job_postings_fact)
    UNION ALL
    SELECT b.job_id, b.skill_id FROM skills_job_dim b JOIN decision d ON b.job_id = d.job_id WHERE d.src = 'keep'
    UNION ALL
    SELECT DISTINCT job_id, skill_id FROM (
        SELECT job_id, unnest(skill_ids) AS skill_id FROM decision WHERE src = 'list'
    )
), old_full AS (
    SELECT f.*, (SELECT coalesce(list_sort(list_distinct(list(skill_id))), []) FROM skills_job_dim b WHERE b.job_id = f.job_id) AS skill_ids
    FROM job_postings_fact f
), new_full AS (
    SELECT f.*, (SELECT coalesce(list_sort(list_distinct(list(skill_id))), []) FROM new_bridge b WHERE b.job_id = f.job_id) AS skill_ids
    FROM new_postings f
), compared AS (
    SELECT coalesce(o.job_id, n.job_id) AS job_id,
           CASE WHEN o.job_id IS NULL THEN 'insert' WHEN n.job_id IS NULL THEN 'delete' ELSE 'update' END AS op,
           list_filter([
           CASE WHEN o.company_id IS DISTINCT FROM n.company_id THEN 'company_id' END,
           CASE WHEN o.job_country IS DISTINCT FROM n.job_country THEN 'job_country' END,
           CASE WHEN o.job_health_insurance IS DISTINCT FROM n.job_health_insurance THEN 'job_health_insurance' END,
           CASE WHEN o.job_location IS DISTINCT FROM n.job_location THEN 'job_location' END,
           CASE WHEN o.job_no_degree_mention IS DISTINCT FROM n.job_no_degree_mention THEN 'job_no_degree_mention' END,
           CASE WHEN o.job_posted_date IS DISTINCT FROM n.job_posted_date THEN 'job_posted_date' END,
           CASE WHEN o.job_schedule_type IS DISTINCT FROM n.job_schedule_type THEN 'job_schedule_type' END,
           CASE WHEN o.job_title IS DISTINCT FROM n.job_title THEN 'job_title' END,
           CASE WHEN o.job_title_short IS DISTINCT FROM n.job_title_short THEN 'job_title_short' END,
           CASE WHEN o.job_via IS DISTINCT FROM n.job_via THEN 'job_via' END,
           CASE WHEN o.job_work_from_home IS DISTINCT FROM n.job_work_from_home THEN 'job_work_from_home' END,
           CASE WHEN o.salary_hour_avg IS DISTINCT FROM n.salary_hour_avg THEN 'salary_hour_avg' END,
           CASE WHEN o.salary_rate IS DISTINCT FROM n.salary_rate THEN 'salary_rate' END,
           CASE WHEN o.salary_year_avg IS DISTINCT FROM n.salary_year_avg THEN 'salary_year_avg' END,
           CASE WHEN o.search_location IS DISTINCT FROM n.search_location THEN 'search_location' END,
           CASE WHEN o.skill_ids IS DISTINCT FROM n.skill_ids THEN 'skill_ids' END
           ], lambda c: c IS NOT NULL) AS changed
    FROM old_full o FULL JOIN new_full n ON o.job_id = n.job_id
)
SELECT job_id, op, CASE WHEN op = 'update' THEN changed END AS changed_columns
FROM compared WHERE op <> 'update' OR len(changed) > 0
