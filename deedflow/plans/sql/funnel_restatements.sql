-- uses: deal_rows
WITH runs AS (SELECT ym, strftime(received_at, '%Y-%m') AS received_ym, count(*) AS new_rows FROM deal_rows GROUP BY 1, 2),
seen AS (
    SELECT runs.*, compromise_signed_at, deed_at, fees, strftime(received_at, '%Y-%m') <= received_ym AS arrived
    FROM runs
    JOIN deal_rows ON deal_rows.ym IS NOT DISTINCT FROM runs.ym
)
SELECT ym, received_ym, new_rows, count(compromise_signed_at) FILTER (arrived) AS compromises,
    count(deed_at) FILTER (arrived) AS deeds, (sum(fees) FILTER (arrived))::DOUBLE AS fees_ht,
    count(*) FILTER (arrived) / count(*) AS completeness
FROM seen
GROUP BY ym, received_ym, new_rows
