-- uses: deal_rows, funnel
WITH lags AS (
    SELECT ym, date_diff('month', compromise_signed_at, deed_at)::INTEGER AS lag_months, count(*) AS deeds,
        sum(fees)::DOUBLE AS fees_ht
    FROM deal_rows
    WHERE ym IS NOT NULL AND deed_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT lags.*, compromises, sum(lags.deeds) OVER (PARTITION BY ym ORDER BY lag_months) / compromises AS cumulative_rate
FROM lags
JOIN funnel USING (ym)
