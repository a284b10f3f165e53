-- Every month that a date can fall in.
SELECT month_start, strftime(month_start, '%Y-%m') AS ym
FROM generate_series(TIMESTAMP '1678-01-01', TIMESTAMP '2261-12-01', INTERVAL 1 MONTH) AS months(month_start)
