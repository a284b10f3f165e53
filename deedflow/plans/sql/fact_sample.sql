-- uses: fact_deal
SELECT * FROM fact_deal ORDER BY row_no LIMIT 200000
