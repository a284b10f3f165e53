-- Every open deal is carried forward month by month, losing the share that deals of its age have lost to deeds.
-- uses: deal_upsert
WITH RECURSIVE deals AS (
    SELECT coalesce(fees_ht, 0) AS fees, date_diff('month', compromise_signed_at, DATE '2025-12-01') AS aged,
        coalesce(date_diff('month', compromise_signed_at, deed_at), 99999) AS waited
    FROM deal_upsert
    WHERE compromise_signed_at < DATE '2026-01-01'
), hazards AS (
    SELECT wait, count(*) FILTER (waited = wait) / count(*) AS hazard
    FROM (SELECT DISTINCT waited AS wait FROM deals WHERE waited BETWEEN 1 AND aged)
    JOIN deals ON aged >= wait AND waited >= wait
    GROUP BY wait
), carried (fees, aged, ahead, closing, remaining) AS (
    SELECT fees, aged, 0, NULL::DOUBLE, 1::DOUBLE FROM deals WHERE waited > aged
    UNION ALL
    SELECT fees, aged, ahead + 1, remaining * hazard, remaining * (1 - coalesce(hazard, 0))
    FROM carried
    LEFT JOIN hazards ON wait = aged + ahead + 1
    WHERE ahead < 12
)
SELECT strftime(DATE '2025-12-01' + to_months(ahead), '%Y-%m') AS ym, round(fsum(closing), 2) AS expected_deeds,
    round(fsum(closing * fees), 2) AS expected_fees
FROM carried
WHERE closing IS NOT NULL
GROUP BY ahead
