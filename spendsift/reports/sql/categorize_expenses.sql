-- uses: labelled
SELECT
    row_id, description_clean, signed_amount::DOUBLE AS signed_amount,
    matched_category, matched_keyword, category, category_group
FROM labelled
