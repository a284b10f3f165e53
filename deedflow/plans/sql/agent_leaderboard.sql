-- uses: agent_month
WITH yearly AS (
    SELECT department, year(ym_date)::INTEGER AS signed_in, agent_id, sum(compromises)::BIGINT AS compromises,
        sum(deeds)::BIGINT AS deeds, sum(fees_ht::DECIMAL(28, 6)) AS fees
    FROM agent_month
    WHERE department IS NOT NULL AND ym IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT department, signed_in AS year, agent_id,
    rank() OVER (PARTITION BY department, signed_in ORDER BY round_even(fees, 2) DESC)::INTEGER AS fee_rank,
    compromises, deeds, fees::DOUBLE AS fees_ht
FROM yearly
QUALIFY fee_rank <= 10
