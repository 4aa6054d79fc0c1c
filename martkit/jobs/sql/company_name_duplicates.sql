WITH k AS (
    SELECT company_id,
           lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name
    FROM company_dim WHERE name IS NOT NULL
), g AS (
    SELECT normalized_name, min(company_id) AS canonical_company_id, count(*) AS group_size FROM k GROUP BY 1 HAVING count(*) >= 2
)
SELECT k.company_id, k.normalized_name, g.canonical_company_id, g.group_size FROM k JOIN g USING (normalized_name)
