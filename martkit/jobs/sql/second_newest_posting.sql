SELECT job_id, job_posted_date FROM job_postings_fact ORDER BY job_id DESC LIMIT 1 OFFSET 1
