SELECT m AS month_start_date,
       CAST(year(m) AS INTEGER) AS year,
       CAST(month(m) AS INTEGER) AS month,
       CAST(quarter(m) AS INTEGER) AS quarter,
       'Q-' || CAST(quarter(m) AS VARCHAR) AS quarter_name,
       CAST(year(m) AS VARCHAR) || '-Q' || CAST(quarter(m) AS VARCHAR) AS year_quarter
FROM (SELECT DISTINCT CAST(date_trunc('month', job_posted_date) AS DATE) AS m FROM job_postings_fact)
