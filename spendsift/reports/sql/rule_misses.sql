-- uses: labelled
SELECT
    source_dir, source_file, row_index, description, existing_category,
    category_group AS final_category,
    if(description = '', 'empty_description', 'no_keyword_match') AS reason
FROM labelled
WHERE matched_category IS NULL
