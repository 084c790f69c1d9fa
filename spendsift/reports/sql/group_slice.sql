-- uses: labelled
SELECT
    row_id, source_dir, source_file, posted_date, description_clean, category,
    signed_amount::DOUBLE AS signed_amount
FROM labelled
WHERE category_group = 'Trips'
