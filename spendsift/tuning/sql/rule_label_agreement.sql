-- uses: labelled
SELECT
    matched_category, existing_category,
    l.category_group AS rule_group,
    g.category_group AS label_group,
    rule_group = label_group AS same_group,
    count(*) AS expenses,
    sum(spend)::DOUBLE AS spend,
    count(*) / sum(count(*)) OVER (PARTITION BY matched_category) AS share
FROM labelled l JOIN label_groups g ON g.label = l.existing_category
WHERE matched_category IS NOT NULL
GROUP BY matched_category, existing_category, rule_group, label_group
