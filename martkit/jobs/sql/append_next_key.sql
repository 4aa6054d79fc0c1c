WITH batch AS (SELECT DISTINCT ON (change_id) change_id, changed_at FROM posting_changes WHERE op = 'insert')
SELECT change_id,
       coalesce((SELECT max(job_id) FROM job_postings_fact), 0) + row_number() OVER (ORDER BY changed_at, change_id) AS job_id
FROM batch
