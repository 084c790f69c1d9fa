-- uses: spending
-- with: raw_rows = stored_and_exported_rows
SELECT
    source_dir, source_file, posted_date, description_clean,
    s.signed_amount::DOUBLE AS signed_amount,
    count(*) FILTER (version = 'stored') AS old_count,
    count(*) FILTER (version = 'exported') AS new_count
FROM spending s SEMI JOIN reexport_rows USING (source_dir, source_file)
GROUP BY source_dir, source_file, posted_date, description_clean, s.signed_amount
HAVING old_count <> new_count
