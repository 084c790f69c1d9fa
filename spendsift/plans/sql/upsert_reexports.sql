-- uses: newest_export_rows
SELECT
    source_dir, source_file, source_row, exported_at AT TIME ZONE 'UTC' AS exported_at,
    posted_date, description, category, debit, credit, amount
FROM (
    SELECT * FROM statement_rows ANTI JOIN reexport_rows USING (source_dir, source_file)
    UNION ALL BY NAME
    SELECT * FROM newest_export_rows
)
