-- uses: churn_features, dim_agent
SELECT dimension, segment, count(*) AS agents, sum(churned)::BIGINT AS churners, sum(churned) / count(*) AS churn_rate,
    sum(fees_0_6::DECIMAL(28, 6))::DOUBLE / count(*) AS mean_fees_0_6
FROM (
    SELECT churned, fees_0_6, unnest(['department', 'sex', 'age_band', 'join_year']) AS dimension, unnest([
        department, sex, CASE WHEN age >= 0 AND age < 130 THEN (floor(age / 10)::INTEGER * 10)::VARCHAR END,
        year(joined_at)::VARCHAR
    ]) AS segment
    FROM churn_features
    JOIN dim_agent ON dim_agent.agent_id IS NOT DISTINCT FROM churn_features.agent_id
)
GROUP BY dimension, segment
