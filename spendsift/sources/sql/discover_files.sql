WITH below AS (
    SELECT input_path, file_path
    FROM input_paths JOIN statement_files ON starts_with(file_path, rtrim(input_path, '/') || '/')
),
named AS (
    SELECT file_path FROM below
    UNION
    SELECT input_path FROM input_paths ANTI JOIN below USING (input_path)
)
SELECT
    file_path,
    regexp_extract(file_path, '(?s)^(.*)/', 1) AS source_dir,
    regexp_extract(file_path, '[^/]*$') AS source_file,
    modified_at IS NOT NULL AS found,
    octet_length(file_bytes) AS size_bytes
FROM named LEFT JOIN statement_files USING (file_path)
WHERE regexp_matches(file_path, '\.[cC][sS][vV][\t-\r\x{85}\p{Z}]*$')
