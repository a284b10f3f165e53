-- uses: deal_rows
SELECT row_no, agent_id, compromise_signed_at, deed_at, fees_ht, ym FROM deal_rows
