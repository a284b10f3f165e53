-- uses: agent_rows
SELECT * EXCLUDE (row_no, received_at) FROM agent_rows QUALIFY row_no = min(row_no) OVER (PARTITION BY agent_id)
