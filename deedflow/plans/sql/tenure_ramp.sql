-- uses: agent_month
SELECT year(joined_at)::INTEGER AS join_year, tenure_months, count(DISTINCT agent_id) AS agents,
    sum(compromises)::BIGINT AS compromises, sum(fees_ht::DECIMAL(28, 6))::DOUBLE AS fees_ht,
    sum(agent_month.fees_ht::DECIMAL(28, 6))::DOUBLE / count(*) AS mean_fees, median(agent_month.fees_ht) AS median_fees
FROM agent_month
WHERE tenure_months >= 0
GROUP BY 1, 2
