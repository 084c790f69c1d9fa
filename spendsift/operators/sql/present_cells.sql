-- Raw rows with every missing cell made null.
-- uses: raw_rows
SELECT
    row_id, version, source_dir, source_file, source_row, loaded_at,
    list_filter(
        [COLUMNS('^(\w+_date|description|memo|category|txn_type|debit|credit|amount)$')],
        lambda cell: cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')
    )[1] AS "\1"
FROM raw_rows
