-- uses: agent_rows
WITH stacked AS (
    SELECT agent_id, row_no, unnest(['email', 'department', 'joined_at', 'left_at', 'sex', 'age']) AS attribute,
        unnest([email, department, joined_at::VARCHAR, left_at::VARCHAR, sex, age::VARCHAR]) AS held
    FROM agent_rows
    WHERE agent_id IS NOT NULL
), compared AS (
    SELECT *, first_value(held) OVER (PARTITION BY agent_id, attribute ORDER BY row_no) AS kept FROM stacked
)
SELECT agent_id, attribute, count(DISTINCT [held]) AS distinct_values, min(row_no) AS kept_row_no,
    min(row_no) FILTER (held IS DISTINCT FROM kept) AS first_conflict_row_no, bool_and(kept IS NULL) AS kept_is_null
FROM compared
GROUP BY agent_id, attribute
HAVING distinct_values > 1
