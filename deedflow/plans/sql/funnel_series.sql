-- uses: funnel
WITH months AS (SELECT *, row_number() OVER (ORDER BY ym NULLS LAST)::INTEGER AS place FROM funnel)
SELECT ym, 'compromises' AS metric, place AS position, compromises::DOUBLE AS value FROM months
UNION ALL SELECT ym, 'deeds', place, deeds FROM months
UNION ALL SELECT ym, 'fees_ht', place, fees_ht FROM months
