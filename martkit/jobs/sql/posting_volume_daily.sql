WITH d AS (
    SELECT CAST(job_posted_date AS DATE) AS posted_day, count(*) AS postings
    FROM job_postings_fact WHERE job_posted_date IS NOT NULL GROUP BY 1
), cal AS (
    SELECT CAST(unnest(generate_series(min(posted_day), max(posted_day), INTERVAL 1 DAY)) AS DATE) AS posted_day FROM d
)
SELECT c.posted_day, coalesce(d.postings, 0) AS postings,
       (SELECT coalesce(sum(d2.postings), 0) FROM d d2
         WHERE d2.posted_day BETWEEN c.posted_day - INTERVAL 6 DAY AND c.posted_day) / 7.0 AS avg_7d
FROM cal c LEFT JOIN d ON c.posted_day = d.posted_day
