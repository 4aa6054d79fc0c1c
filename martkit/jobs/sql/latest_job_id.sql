SELECT max(job_id) AS max_job_id FROM job_postings_fact
