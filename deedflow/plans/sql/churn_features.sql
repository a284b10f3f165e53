-- uses: dim_agent, agent_month
SELECT agents.agent_id, (agents.left_at IS NOT NULL)::INTEGER AS churned,
    coalesce(sum(fees_ht::DECIMAL(28, 6)), 0)::DOUBLE AS fees_0_6,
    coalesce(sum(compromises), 0)::BIGINT AS compromises_0_6, count(DISTINCT ym) AS months_obs
FROM dim_agent agents
LEFT JOIN agent_month months ON months.agent_id = agents.agent_id AND tenure_months BETWEEN 0 AND 6
GROUP BY 1, 2
