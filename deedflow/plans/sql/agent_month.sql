-- uses: agent_month_totals, dim_agent
SELECT totals.*, joined_at, department, age, sex, left_at, strptime(ym, '%Y-%m') AS ym_date,
    round_even((epoch_us(strptime(ym, '%Y-%m')) - epoch_us(joined_at)) / 1e6 / 2629746, 0)::INTEGER AS tenure_months
FROM agent_month_totals totals
LEFT JOIN dim_agent USING (agent_id)
