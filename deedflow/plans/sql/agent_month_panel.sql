-- uses: agent_month_totals, calendar
WITH spans AS (
    SELECT agent_id, min(ym) AS earliest, max(ym) AS latest FROM agent_month_totals WHERE agent_id IS NOT NULL GROUP BY 1
), pairs AS (
    SELECT spans.agent_id, calendar.ym, compromises, deeds, fees_ht::DECIMAL(28, 6) AS fees,
        date_diff('month', strptime(sold.ym, '%Y-%m'), month_start) AS ago
    FROM spans
    JOIN calendar ON calendar.ym BETWEEN earliest AND latest
    JOIN agent_month_totals sold ON sold.agent_id = spans.agent_id AND sold.ym <= calendar.ym
)
SELECT agent_id, ym, coalesce(max(compromises) FILTER (ago = 0), 0) AS compromises,
    coalesce(max(deeds) FILTER (ago = 0), 0) AS deeds, coalesce(sum(fees) FILTER (ago = 0), 0)::DOUBLE AS fees_ht,
    coalesce(sum(fees) FILTER (ago < 12), 0)::DOUBLE AS fees_12m, min(ago)::INTEGER AS idle_months
FROM pairs
GROUP BY agent_id, ym
