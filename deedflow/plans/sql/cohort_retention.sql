-- uses: dim_agent, agent_month_totals, calendar
WITH followed AS (
    SELECT agent_id, strftime(joined_at, '%Y-%m') AS cohort, ym,
        date_diff('month', joined_at, month_start)::INTEGER AS months_since,
        left_at IS NULL OR strftime(left_at, '%Y-%m') > ym AS stays
    FROM dim_agent
    JOIN calendar ON month_start BETWEEN date_trunc('month', joined_at) AND joined_at + INTERVAL 36 MONTH
    WHERE agent_id IS NOT NULL AND ym <= '2025-12'
)
SELECT cohort, months_since, count(*) AS cohort_size, count(*) FILTER (stays) AS retained,
    count(compromises) AS selling, count(*) FILTER (stays) / count(*) AS retention
FROM followed
LEFT JOIN agent_month_totals USING (agent_id, ym)
GROUP BY cohort, months_since
