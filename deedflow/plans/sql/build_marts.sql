-- uses: dim_agent, deal_rows, agent_month, funnel, churn_features
SELECT 'fact_deal' AS mart, count(*) AS row_count, count(DISTINCT agent_id) AS agents,
    count(compromise_signed_at) AS compromises, count(deed_at) AS deeds, sum(fees)::DOUBLE AS fees
FROM deal_rows
UNION ALL
SELECT 'dim_agent', count(*), count(DISTINCT agent_id), NULL, NULL, NULL FROM dim_agent
UNION ALL
SELECT 'mart_agent_month', count(*), count(DISTINCT agent_id), sum(compromises)::BIGINT, sum(deeds)::BIGINT,
    sum(fees_ht::DECIMAL(28, 6))
FROM agent_month
UNION ALL
SELECT 'mart_funnel', count(*), NULL, sum(compromises)::BIGINT, sum(deeds)::BIGINT, sum(fees_ht::DECIMAL(28, 6))
FROM funnel
UNION ALL
SELECT 'mart_churn_pred', count(*), count(DISTINCT agent_id), sum(compromises_0_6)::BIGINT, NULL,
    sum(fees_0_6::DECIMAL(28, 6))
FROM churn_features
