-- uses: agent_rows
SELECT * EXCLUDE (received_at), count(*) OVER (PARTITION BY agent_id) AS rows_seen
FROM agent_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY agent_id)
