-- Every row of the deal export, conformed, with its fees also as an exact decimal that is never null.
-- uses: readings
SELECT row_no, id_conseiller::VARCHAR AS agent_id, signed.month_first AS compromise_signed_at,
    deed.month_first AS deed_at, paid.number AS fees_ht, strftime(signed.month_first, '%Y-%m') AS ym,
    coalesce(paid.number, 0)::DECIMAL(28, 6) AS fees, transaction_id, id_mandat AS mandate_id, received_at
FROM deal_export
LEFT JOIN readings signed ON signed.raw = date_compromis
LEFT JOIN readings deed ON deed.raw = date_acte
LEFT JOIN readings paid ON paid.raw = honoraires_ht
