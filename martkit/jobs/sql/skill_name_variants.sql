WITH k AS (
    SELECT skill_id, lower(regexp_replace(skills, '^\s+|\s+$', '', 'g')) AS normalized_name FROM skills_dim WHERE skills IS NOT NULL
), g AS (
    SELECT normalized_name, min(skill_id) AS canonical_skill_id, count(*) AS group_size FROM k GROUP BY 1 HAVING count(*) >= 2
)
SELECT k.skill_id, k.normalized_name, g.canonical_skill_id, g.group_size FROM k JOIN g USING (normalized_name)
