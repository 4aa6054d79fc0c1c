WITH d AS (
    SELECT batch_id, change_id, count(*) AS copies, any_value(op) AS op, max(changed_at) AS changed_at,
           bool_or(op IN ('insert', 'update', 'delete') AND job_id IS NOT NULL) AS valid
    FROM posting_changes GROUP BY batch_id, change_id
), bmax AS (SELECT batch_id, max(changed_at) AS m FROM posting_changes GROUP BY batch_id),
prior AS (SELECT b.batch_id, (SELECT max(m) FROM bmax b2 WHERE b2.batch_id < b.batch_id) AS pm FROM bmax b)
SELECT d.batch_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_changes,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered_rows,
       count(*) FILTER (WHERE d.changed_at < p.pm) AS late_changes,
       count(*) FILTER (WHERE NOT coalesce(valid, false)) AS invalid_changes,
       count(*) FILTER (WHERE coalesce(valid, false) AND op = 'insert') AS inserts,
       count(*) FILTER (WHERE coalesce(valid, false) AND op = 'update') AS updates,
       count(*) FILTER (WHERE coalesce(valid, false) AND op = 'delete') AS deletes
FROM d JOIN prior p ON d.batch_id = p.batch_id GROUP BY d.batch_id
