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
