-- The file-safe name of each group in use.
-- uses: labelled
SELECT
    category_group,
    coalesce(
        nullif(trim(regexp_replace(category_group, '[^\p{L}\p{N}._-]', '_', 'g'), '_'), ''),
        'uncategorized'
    ) AS group_slug
FROM (SELECT DISTINCT category_group FROM labelled)
