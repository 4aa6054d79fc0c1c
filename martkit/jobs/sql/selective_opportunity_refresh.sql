WITH decisive AS (
    SELECT * FROM posting_changes WHERE op IN ('insert', 'update', 'delete') AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1
), after AS (
    SELECT job_id, job_title_short, salary_year_avg, false AS changed FROM job_postings_fact WHERE job_id NOT IN (SELECT job_id FROM decisive)
    UNION ALL
    SELECT job_id, job_title_short, salary_year_avg, true FROM decisive WHERE op <> 'delete'
), old_medians AS (
    SELECT job_title_short AS title, median(salary_year_avg) AS m FROM job_postings_fact GROUP BY ALL
), new_medians AS (
    SELECT job_title_short AS title, median(salary_year_avg) AS m FROM after GROUP BY ALL
), titles AS (
    SELECT title FROM old_medians UNION SELECT title FROM new_medians
)
SELECT t.title AS job_title_short, any_value(o.m) AS median_before, any_value(n.m) AS median_after, count(a.job_id) AS postings,
       count(*) FILTER (a.changed) AS changed_postings,
       count(*) FILTER (NOT a.changed AND coalesce(a.salary_year_avg > o.m, false) <> coalesce(a.salary_year_avg > n.m, false)) AS moved_postings
FROM titles t LEFT JOIN old_medians o ON t.title IS NOT DISTINCT FROM o.title
LEFT JOIN new_medians n ON t.title IS NOT DISTINCT FROM n.title
LEFT JOIN after a ON t.title IS NOT DISTINCT FROM a.job_title_short
GROUP BY t.title
