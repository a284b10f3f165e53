-- uses: raw_values, readings
WITH judged AS (
    SELECT column_name, text, coalesce(text, '') = '' AS is_blank,
        CASE WHEN column_name LIKE 'date%' THEN month_first IS NOT NULL ELSE number IS NOT NULL END AS is_parsed,
        column_name LIKE 'date%' AND month_first != day_first AS is_ambiguous,
        count(*) OVER (PARTITION BY column_name, text) AS occurrences
    FROM raw_values
    LEFT JOIN readings USING (raw)
    WHERE column_name != 'date_mandat'
)
SELECT column_name, count(*) FILTER (is_blank) AS blank, count(*) FILTER (is_parsed) AS parsed,
    count(*) FILTER (NOT is_blank AND NOT is_parsed) AS rejected, count(*) FILTER (is_ambiguous) AS ambiguous,
    first(text ORDER BY occurrences DESC, text) FILTER (NOT is_blank AND NOT is_parsed) AS top_rejected
FROM judged
GROUP BY column_name
