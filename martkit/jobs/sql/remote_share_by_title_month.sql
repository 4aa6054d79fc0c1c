SELECT job_title_short, CAST(date_trunc('month', job_posted_date) AS DATE) AS month_start_date,
       count(*) AS postings, CAST(count(*) FILTER (WHERE job_work_from_home = true) AS BIGINT) AS remote,
       CAST(count(*) FILTER (WHERE job_work_from_home IS NULL) AS BIGINT) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE job_work_from_home IS NULL) > 0
            THEN count(*) FILTER (WHERE job_work_from_home = true) / (count(*) - count(*) FILTER (WHERE job_work_from_home IS NULL)) END AS remote_share
FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1, 2
