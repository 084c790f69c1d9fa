SELECT
    file_path,
    first_value(file_path) OVER (alike ORDER BY modified_at, file_path) AS original_path,
    file_path = original_path AS is_original,
    count(*) OVER alike AS copies,
    octet_length(file_bytes) AS size_bytes
FROM statement_files
WHERE regexp_matches(file_path, '\.[cC][sS][vV][\t-\r\x{85}\p{Z}]*$')
    AND octet_length(file_bytes) > 0
WINDOW alike AS (PARTITION BY file_bytes)
QUALIFY copies > 1
