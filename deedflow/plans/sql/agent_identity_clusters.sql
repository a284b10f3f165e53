-- uses: agent_rows
WITH RECURSIVE addresses AS (
    SELECT DISTINCT agent_id, email FROM agent_rows WHERE agent_id IS NOT NULL AND email LIKE '%@%'
), reached (agent_id, other_id) AS (
    SELECT agent_id, agent_id FROM agent_rows WHERE agent_id IS NOT NULL
    UNION
    SELECT reached.agent_id, theirs.agent_id
    FROM reached
    JOIN addresses ours ON ours.agent_id = other_id
    JOIN addresses theirs ON theirs.email = ours.email
)
SELECT agent_id, min(other_id::BIGINT)::VARCHAR AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY agent_id
