-- What each distinct raw text reads as: a date, month first or day first, and a number.
-- uses: raw_values
WITH parts AS (
    SELECT raw, text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|[+-]\d\d:\d\d)?)?$',
        ['day', 'h', 'm', 's', 'fraction']
    ) AS part
    FROM (SELECT DISTINCT raw, text FROM raw_values)
), days AS (
    SELECT raw, text,
        try_strptime(part['day'], '%Y-%m-%d') AS iso,
        try_strptime(part['day'], '%m/%d/%Y') AS mdy,
        try_strptime(part['day'], '%d/%m/%Y') AS dmy,
        to_microseconds(
            (('0' || part['h'])::BIGINT * 3600 + ('0' || part['m'])::BIGINT * 60 + ('0' || part['s'])::BIGINT) * 1000000
            + left(part['fraction'] || '000000', 6)::BIGINT
        ) AS time_of_day
    FROM parts
)
SELECT raw,
    CASE WHEN year(coalesce(iso, mdy, dmy)) BETWEEN 1678 AND 2261 THEN coalesce(iso, mdy, dmy) + time_of_day END AS month_first,
    CASE WHEN year(coalesce(iso, dmy, mdy)) BETWEEN 1678 AND 2261 THEN coalesce(iso, dmy, mdy) + time_of_day END AS day_first,
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END AS number
FROM days
