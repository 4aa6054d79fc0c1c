SELECT 'Dim Company' AS table_name, count(*) AS row_count FROM company_dim
UNION ALL SELECT 'Dim Skills', count(*) FROM skills_dim
UNION ALL SELECT 'Fact Job Postings', count(*) FROM job_postings_fact
UNION ALL SELECT 'Bridge Job Skills', count(*) FROM skills_job_dim
