-- uses: agent_month
SELECT department, row_number() OVER (ORDER BY department)::INTEGER AS position
FROM (SELECT DISTINCT department FROM agent_month WHERE department IS NOT NULL)
ORDER BY department
LIMIT 200
