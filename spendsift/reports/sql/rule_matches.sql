-- uses: labelled
SELECT
    source_dir, source_file, row_index, description, matched_category, matched_keyword,
    category_group AS final_category
FROM labelled
WHERE matched_category IS NOT NULL
