-- uses: readings, deal_rows, calendar
WITH offers AS (
    SELECT id_mandat AS mandate_id, strftime(month_first, '%Y-%m') AS opens,
        strftime(month_first + INTERVAL 12 MONTH, '%Y-%m') AS lapses,
        nullif(lower(regexp_replace(type_mandat, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS mandate_type
    FROM mandate_export
    JOIN readings ON raw = date_mandat
    WHERE id_mandat IS NOT NULL AND month_first IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mandate_id, opens ORDER BY month_first DESC, mandate_type DESC NULLS LAST) = 1
), terms AS (
    SELECT *, lead(opens) OVER turn AS renews, row_number() OVER turn = 1 AS is_first
    FROM offers
    WINDOW turn AS (PARTITION BY mandate_id ORDER BY opens)
), outcomes AS (
    SELECT mandate_type, opens, lapses, renews,
        min(ym) FILTER ((is_first OR ym >= opens) AND (renews IS NULL OR ym < renews) AND ym <= lapses) AS sells
    FROM terms
    LEFT JOIN (SELECT DISTINCT mandate_id, ym FROM deal_rows) USING (mandate_id)
    GROUP BY mandate_id, 1, 2, 3, 4
), counted AS (
    SELECT mandate_type, ym, count(*) FILTER (opens = ym) AS taken,
        count(*) FILTER (sells IS NOT NULL AND greatest(sells, opens) = ym) AS agreed,
        count(*) FILTER (sells IS NULL AND renews <= lapses AND renews = ym) AS renewed,
        count(*) FILTER (sells IS NULL AND coalesce(renews > lapses, true) AND lapses = ym) AS lapsed,
        count(*) FILTER (least(sells, renews, lapses) > ym) AS stock
    FROM outcomes
    JOIN calendar ON ym BETWEEN opens AND '2025-12'
    GROUP BY mandate_type, ym
)
SELECT *, stock / nullif(agreed, 0) AS months_of_supply FROM counted
