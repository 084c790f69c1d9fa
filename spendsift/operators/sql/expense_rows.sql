-- uses: spending
SELECT
    row_id, row_index, source_dir, source_file, posted_date, description_clean,
    signed_amount::DOUBLE AS signed_amount
FROM spending
