-- Every date and number of the exports as written, and without outer white space.
SELECT column_name, raw, regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text
FROM (
    SELECT 'date_entree' AS column_name, date_entree AS raw FROM agent_export
    UNION ALL SELECT 'date_sortie', date_sortie FROM agent_export
    UNION ALL SELECT 'age', age FROM agent_export
    UNION ALL SELECT 'date_compromis', date_compromis FROM deal_export
    UNION ALL SELECT 'date_acte', date_acte FROM deal_export
    UNION ALL SELECT 'honoraires_ht', honoraires_ht FROM deal_export
    UNION ALL SELECT 'date_mandat', date_mandat FROM mandate_export
)
