-- uses: readings
SELECT id_mandat AS mandate_id, id_conseiller::VARCHAR AS agent_id, month_first AS created_at,
    nullif(lower(regexp_replace(type_mandat, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS mandate_type,
    strftime(month_first, '%Y-%m') AS ym
FROM mandate_export
LEFT JOIN readings ON raw = date_mandat
WHERE id_mandat IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_mandat
    ORDER BY month_first NULLS LAST, received_at, id_conseiller NULLS LAST, mandate_type NULLS LAST
) = 1
