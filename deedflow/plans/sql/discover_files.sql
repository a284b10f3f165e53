SELECT file_id, origin, path, lower(name['extension']) AS format, name['stem'] AS stem,
    octet_length(content) AS size_bytes, row_number() OVER (PARTITION BY origin ORDER BY path) AS position
FROM (
    SELECT *, regexp_extract(path, '(?i)([^/]+)\.(csv|xlsx|xls|parquet)$', ['stem', 'extension']) AS name FROM raw_files
)
WHERE name['stem'] != '' AND (origin = 'local' OR origin = 'remote' AND path NOT LIKE '%/%')
