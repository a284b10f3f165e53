-- uses: deal_rows, dim_agent
WITH checked AS (
    SELECT deals.row_no, deals.transaction_id, deals.agent_id, [
        CASE WHEN deals.agent_id IS NULL THEN 'no_agent' END,
        CASE WHEN deals.agent_id IS NOT NULL AND agents.agent_id IS NULL THEN 'unknown_agent' END,
        CASE WHEN compromise_signed_at IS NULL THEN 'undated' END,
        CASE WHEN deed_at IS NULL AND regexp_matches(date_acte, '[^\s\v\x85\pZ]') THEN 'bad_deed_date' END,
        CASE WHEN fees_ht IS NULL AND regexp_matches(honoraires_ht, '[^\s\v\x85\pZ]') THEN 'bad_fees' END,
        CASE WHEN fees_ht < 0 THEN 'negative_fees' END,
        CASE WHEN deed_at::DATE < compromise_signed_at::DATE THEN 'deed_before_signing' END,
        CASE WHEN compromise_signed_at::DATE < joined_at::DATE THEN 'before_joining' END,
        CASE WHEN compromise_signed_at::DATE > left_at::DATE THEN 'after_leaving' END,
        CASE WHEN deals.transaction_id IS NOT NULL
            AND deals.row_no > min(deals.row_no) OVER (PARTITION BY deals.transaction_id) THEN 'repeated_transaction' END
    ] AS issues
    FROM deal_rows deals
    JOIN deal_export written ON written.row_no = deals.row_no
    LEFT JOIN dim_agent agents ON agents.agent_id = deals.agent_id
)
SELECT * FROM (SELECT row_no, unnest(issues) AS issue, transaction_id, agent_id FROM checked) WHERE issue IS NOT NULL
