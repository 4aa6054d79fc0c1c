SELECT change_id, batch_id, op, job_id, changed_at,
       CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'bad_op' ELSE 'null_job_id' END AS reason
FROM (SELECT DISTINCT change_id, batch_id, op, job_id, changed_at FROM posting_changes)
WHERE op IS NULL OR op NOT IN ('insert', 'update', 'delete') OR job_id IS NULL
