-- uses: typed_rows
SELECT row_id, description, description_clean, memo, existing_category
FROM typed_rows
WHERE NOT is_blank
