-- uses: fact_mandate, deal_rows
WITH outcomes AS (
    SELECT mandates.ym, mandate_type, count(compromise_signed_at) > 0 AS agreed, count(deed_at) > 0 AS sold,
        min(compromise_signed_at)::DATE - created_at::DATE AS waited
    FROM fact_mandate mandates
    LEFT JOIN deal_rows USING (mandate_id)
    GROUP BY mandate_id, mandates.ym, mandate_type, created_at
)
SELECT ym, mandate_type, count(*) AS mandates, count(*) FILTER (agreed) AS with_compromise,
    count(*) FILTER (sold) AS with_deed, count(*) FILTER (agreed) / count(*) AS conversion,
    sum(waited) FILTER (waited >= 0) / count(*) FILTER (waited >= 0) AS mean_days
FROM outcomes
GROUP BY ym, mandate_type
