-- uses: agent_month, dim_agent
SELECT ym, sum(fees)::DOUBLE AS funnel_fees,
    coalesce(sum(fees) FILTER (agent_id IS NULL), 0)::DOUBLE AS no_agent_fees,
    coalesce(sum(fees) FILTER (agent_id IS NOT NULL AND NOT known), 0)::DOUBLE AS unknown_agent_fees,
    coalesce(sum(fees) FILTER (known AND tenure_months IS NULL), 0)::DOUBLE AS no_tenure_fees,
    coalesce(sum(fees) FILTER (tenure_months < 0), 0)::DOUBLE AS before_joining_fees,
    coalesce(sum(fees) FILTER (tenure_months BETWEEN 0 AND 6), 0)::DOUBLE AS early_fees,
    coalesce(sum(fees) FILTER (tenure_months > 6), 0)::DOUBLE AS established_fees
FROM (
    SELECT *, fees_ht::DECIMAL(28, 6) AS fees,
        EXISTS (SELECT 1 FROM dim_agent WHERE dim_agent.agent_id = agent_month.agent_id) AS known
    FROM agent_month
)
GROUP BY ym
