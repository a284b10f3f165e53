-- uses: deal_rows, readings
WITH deals AS (
    SELECT strftime(day_first, '%Y-%m') AS french, ym AS usual, deed_at, fees
    FROM deal_rows
    JOIN deal_export USING (row_no)
    LEFT JOIN readings ON raw = date_compromis
), months AS (
    SELECT french AS ym FROM deals UNION SELECT usual FROM deals
)
SELECT ym,
    (SELECT count(french) FROM deals WHERE french = ym) AS compromises,
    (SELECT count(deed_at) FROM deals WHERE french IS NOT DISTINCT FROM ym) AS deeds,
    (SELECT coalesce(sum(fees), 0)::DOUBLE FROM deals WHERE french IS NOT DISTINCT FROM ym) AS fees_ht,
    (SELECT count(*) FROM deals WHERE french = ym AND usual != french) AS moved_in,
    (SELECT count(*) FROM deals WHERE usual = ym AND usual != french) AS moved_out
FROM months
