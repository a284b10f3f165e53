-- uses: agent_rows
WITH changes AS (
    SELECT *
    FROM agent_rows
    WHERE agent_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY agent_id ORDER BY received_at, row_no)
    QUALIFY row_number() OVER arrival = 1 OR email IS DISTINCT FROM lag(email) OVER arrival
        OR department IS DISTINCT FROM lag(department) OVER arrival OR left_at IS DISTINCT FROM lag(left_at) OVER arrival
)
SELECT agent_id, (row_number() OVER arrival)::INTEGER AS version, email, department, left_at,
    received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY agent_id ORDER BY received_at, row_no)
