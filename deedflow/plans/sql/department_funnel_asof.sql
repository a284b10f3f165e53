-- uses: deal_upsert, agent_history
WITH placed AS (
    SELECT *, (
        SELECT coalesce(max(known.version), 1)
        FROM agent_history known
        WHERE known.agent_id = deal_upsert.agent_id AND valid_from <= compromise_signed_at
    ) AS version
    FROM deal_upsert
)
SELECT department, ym, count(compromise_signed_at) AS compromises, count(deed_at) AS deeds,
    coalesce(sum(fees_ht::DECIMAL(28, 6)), 0)::DOUBLE AS fees_ht
FROM placed
LEFT JOIN agent_history USING (agent_id, version)
GROUP BY department, ym
