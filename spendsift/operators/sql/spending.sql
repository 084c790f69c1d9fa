-- The expenses.
-- uses: signed_rows
SELECT
    *,
    -signed_amount AS spend,
    row_number() OVER (ORDER BY source_dir, source_file, source_row) - 1 AS row_index
FROM signed_rows
WHERE signed_amount < 0
