-- uses: agent_rows, dim_agent
WITH RECURSIVE addresses AS (
    SELECT DISTINCT agent_id, email
    FROM agent_rows
    WHERE agent_id IS NOT NULL AND email LIKE '%@%' AND NOT regexp_matches(email, '^(accueil|agence|contact|info)@')
), reached (agent_id, other_id) AS (
    SELECT agent_id, agent_id FROM agent_rows WHERE agent_id IS NOT NULL
    UNION
    SELECT reached.agent_id, theirs.agent_id
    FROM reached
    JOIN addresses ours ON ours.agent_id = other_id
    JOIN addresses theirs ON theirs.email = ours.email
), members AS (
    SELECT person, joined_at::DATE AS joined_on, left_at::DATE AS left_on
    FROM (SELECT agent_id, min(other_id) AS person FROM reached GROUP BY agent_id)
    JOIN dim_agent USING (agent_id)
), comebacks AS (
    SELECT later.person
    FROM members later
    JOIN members earlier ON earlier.person = later.person AND coalesce(earlier.joined_on, DATE '0001-01-01') < later.joined_on
    GROUP BY later.person, later.joined_on
    HAVING bool_and(coalesce(earlier.left_on <= later.joined_on, false))
), persons AS (
    SELECT year(min(joined_on))::INTEGER AS join_year, count(*) AS held, count(left_on) AS closed,
        person IN (SELECT person FROM comebacks) AS returned
    FROM members
    GROUP BY person
)
SELECT join_year, sum(held)::BIGINT AS ids, count(*) AS persons, count(*) FILTER (returned) AS returners,
    sum(closed) / sum(held) AS id_churn_rate, count(*) FILTER (closed = held) / count(*) AS person_churn_rate
FROM persons
GROUP BY join_year
