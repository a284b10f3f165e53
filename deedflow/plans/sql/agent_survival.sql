-- uses: dim_agent, churn_features
WITH spells AS (
    SELECT compromises_0_6 > 0 AS early_seller, coalesce(left_at < TIMESTAMP '2026-01-01', false) AS departs,
        ((epoch_us(least(left_at, TIMESTAMP '2026-01-01')) - epoch_us(joined_at)) // 2629746000000)::INTEGER AS stayed
    FROM dim_agent
    JOIN churn_features ON churn_features.agent_id IS NOT DISTINCT FROM dim_agent.agent_id
    WHERE joined_at < TIMESTAMP '2026-01-01' AND coalesce(left_at >= joined_at, true)
), steps AS (
    SELECT early_seller, stayed,
        (SELECT count(*) FROM spells s WHERE s.early_seller = spells.early_seller AND s.stayed >= spells.stayed) AS at_risk,
        count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS censored
    FROM spells
    GROUP BY early_seller, stayed
)
SELECT early_seller, stayed AS months, at_risk, departures, censored,
    list_product(list(1 - departures / at_risk) OVER (PARTITION BY early_seller ORDER BY stayed)) AS survival
FROM steps
