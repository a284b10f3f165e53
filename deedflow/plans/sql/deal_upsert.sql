-- uses: deal_rows
SELECT transaction_id, agent_id, compromise_signed_at, deed_at, fees_ht, ym, row_no, received_at,
    count(*) OVER (PARTITION BY transaction_id) AS versions
FROM deal_rows
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, row_no DESC) = 1
