-- uses: deal_rows
WITH earned AS (
    SELECT year(compromise_signed_at)::INTEGER AS signed_in, sum(fees) AS amount
    FROM deal_rows
    WHERE agent_id IS NOT NULL AND ym IS NOT NULL
    GROUP BY signed_in, agent_id
    HAVING amount >= 0.01
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, count(*) OVER (PARTITION BY signed_in) AS n,
        sum(amount) OVER largest_first - amount * row_number() OVER largest_first AS gap_to_larger
    FROM earned
    WINDOW largest_first AS (PARTITION BY signed_in ORDER BY amount DESC ROWS UNBOUNDED PRECEDING)
)
SELECT signed_in AS year, n AS agents, sum(amount)::DOUBLE AS fees_ht,
    max(amount)::DOUBLE / sum(amount)::DOUBLE AS top_agent_share,
    (sum(amount) FILTER (place <= ceil(n / 10)))::DOUBLE / sum(amount)::DOUBLE AS top_decile_share,
    sum(gap_to_larger)::DOUBLE / n / sum(amount)::DOUBLE AS gini
FROM ranked
GROUP BY signed_in, n
