-- uses: agent_month
SELECT * FROM agent_month WHERE department IN ('01', '2A', '75', '971')
