-- uses: labelled, group_slugs
SELECT
    row_number() OVER (ORDER BY category_group) AS line_no,
    category_group, group_slug,
    count(*) OVER (PARTITION BY group_slug) AS groups_with_slug,
    count(DISTINCT category) AS categories,
    count(*) AS expenses
FROM labelled JOIN group_slugs USING (category_group)
GROUP BY category_group, group_slug
