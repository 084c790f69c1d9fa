-- The expenses with their winning rule, category and group.
-- uses: spending, hits, label_groups
SELECT
    s.*,
    w.category AS matched_category,
    w.keyword AS matched_keyword,
    g.label AS category,
    g.category_group
FROM spending s
LEFT JOIN (FROM hits WHERE place = 1) w USING (description)
JOIN label_groups g ON g.label = coalesce(w.category, s.existing_category, 'Uncategorized')
