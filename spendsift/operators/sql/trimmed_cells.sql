-- Cells without outer Unicode white space. Missing cells are null; blank ones are empty.
-- uses: present_cells
SELECT
    row_id, version, source_dir, source_file, source_row, loaded_at,
    regexp_replace(
        COLUMNS('^(\w+_date|description|memo|category|txn_type|debit|credit|amount)$'),
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
    ) AS "\1"
FROM present_cells
