SELECT job_id, job_title_short FROM job_postings_fact
WHERE coalesce(job_work_from_home, false) = false ORDER BY job_id LIMIT 1
