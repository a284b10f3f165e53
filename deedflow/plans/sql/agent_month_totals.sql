-- uses: deal_rows
SELECT agent_id, ym, count(compromise_signed_at) AS compromises, count(deed_at) AS deeds, sum(fees)::DOUBLE AS fees_ht
FROM deal_rows
GROUP BY agent_id, ym
