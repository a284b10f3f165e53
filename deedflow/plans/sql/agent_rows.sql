-- Every row of the agent export, conformed.
-- uses: readings
WITH trimmed AS (
    SELECT * REPLACE (
        regexp_replace(mail, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS mail,
        regexp_replace(departement, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS departement,
        regexp_replace(sexe, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS sexe
    )
    FROM agent_export
)
SELECT id_conseiller::VARCHAR AS agent_id, lower(mail) AS email,
    repeat('0', greatest(2 - length(departement), 0)) || departement AS department,
    joined.month_first AS joined_at, gone.month_first AS left_at, sexe AS sex, aged.number AS age, row_no, received_at
FROM trimmed
LEFT JOIN readings joined ON joined.raw = date_entree
LEFT JOIN readings gone ON gone.raw = date_sortie
LEFT JOIN readings aged ON aged.raw = trimmed.age
