-- uses: dim_agent
SELECT agent_id, churned,
    CASE WHEN row_number() OVER (PARTITION BY churned ORDER BY md5(concat('42:', agent_id)), agent_id)
        <= floor(0.25 * count(*) OVER (PARTITION BY churned) + 0.5) THEN 'test' ELSE 'train' END AS split
FROM (SELECT agent_id, (left_at IS NOT NULL)::INTEGER AS churned FROM dim_agent)
