WITH RECURSIVE s AS (
    SELECT DISTINCT job_id, skill_id FROM skills_job_dim
), pairs AS (
    SELECT a.skill_id AS x, b.skill_id AS y
    FROM s a JOIN s b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
    GROUP BY 1, 2 HAVING count(*) >= 20
), edges AS (
    SELECT x, y FROM pairs UNION SELECT y, x FROM pairs
), nodes AS (
    SELECT DISTINCT skill_id AS n FROM skills_job_dim
), reach(n, r) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT reach.n, edges.y FROM reach JOIN edges ON reach.r = edges.x
), comp AS (
    SELECT n, min(r) AS component_id FROM reach GROUP BY n
)
SELECT n AS skill_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
