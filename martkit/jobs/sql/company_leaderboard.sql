WITH per AS (
    SELECT company_id, count(*) AS postings, count(DISTINCT job_title_short) AS distinct_titles,
           count(*) FILTER (WHERE job_work_from_home = true) AS remote
    FROM job_postings_fact WHERE company_id IS NOT NULL GROUP BY company_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY postings DESC, company_id ASC) AS INTEGER) AS rank FROM per
)
SELECT r.rank, r.company_id, c.name AS company_name, r.postings, CAST(r.distinct_titles AS BIGINT) AS distinct_titles,
       CAST(r.remote AS BIGINT) AS remote
FROM ranked r LEFT JOIN company_dim c ON r.company_id = c.company_id
WHERE r.rank <= 20
