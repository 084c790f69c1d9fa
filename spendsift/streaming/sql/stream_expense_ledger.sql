-- uses: labelled
SELECT
    row_id, source_dir, source_file, sign_mode, signed_amount::DOUBLE AS signed_amount,
    category, category_group
FROM labelled
