WITH sizes AS (
  SELECT company_id, count(*) AS n FROM job_postings_fact WHERE company_id IS NOT NULL GROUP BY company_id
), counted AS (
  SELECT b.skill_id,
    CASE WHEN s.n IS NULL THEN 'unknown' WHEN s.n < 10 THEN '1-9' WHEN s.n < 100 THEN '10-99' WHEN s.n < 1000 THEN '100-999' ELSE '1000+' END AS size_band,
    count(*) AS postings, count(DISTINCT p.company_id) AS companies
  FROM skills_job_dim b JOIN job_postings_fact p USING (job_id) LEFT JOIN sizes s ON s.company_id = p.company_id
  GROUP BY ALL
)
SELECT skill_id, size_band, d.skills AS skill_name, postings, companies, postings / sum(postings) OVER (PARTITION BY skill_id) AS share
FROM counted LEFT JOIN skills_dim d USING (skill_id)
