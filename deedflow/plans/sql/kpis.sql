-- uses: deal_rows
SELECT sum(fees)::DOUBLE AS ca_ht,
    replace(format('{:,}', round_even(sum(fees), 0)::BIGINT), ',', ' ') || ' €' AS ca_ht_text,
    count(compromise_signed_at) AS compromises, count(deed_at) AS deeds
FROM deal_rows
