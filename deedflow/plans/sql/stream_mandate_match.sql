-- uses: deal_rows, readings
SELECT DISTINCT row_no, month_first AS mandate_at, mandate_id, compromise_signed_at,
    (compromise_signed_at::DATE - month_first::DATE)::INTEGER AS days_on_market
FROM deal_rows
JOIN mandate_export ON id_mandat = mandate_id
JOIN readings ON raw = date_mandat
WHERE compromise_signed_at::DATE - month_first::DATE BETWEEN 0 AND 365
