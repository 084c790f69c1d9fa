-- uses: spending, hits, label_groups
-- with: rules = rules_of_both_books
SELECT
    was.label AS old_category,
    now.label AS new_category,
    was.category_group AS old_group,
    now.category_group AS new_group,
    was.label <> now.label AS changed,
    count(*) AS expenses,
    sum(signed_amount)::DOUBLE AS total_amount
FROM spending
LEFT JOIN (FROM hits WHERE place = 1 AND rulebook = 'current') a USING (description)
LEFT JOIN (FROM hits WHERE place = 1 AND rulebook = 'draft') b USING (description)
JOIN label_groups was ON was.label = coalesce(a.category, existing_category, 'Uncategorized')
JOIN label_groups now ON now.label = coalesce(b.category, existing_category, 'Uncategorized')
GROUP BY ALL
