-- The group of every label that can occur.
-- uses: typed_rows, rules
WITH names AS (
    SELECT existing_category AS label FROM typed_rows
    UNION SELECT category FROM rules
    UNION SELECT 'Uncategorized'
)
SELECT label, coalesce(arg_min(category_group, rule_position), label) AS category_group
FROM names
LEFT JOIN group_rules ON regexp_full_match(
    regexp_replace(label, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
    replace(label_pattern, '\s', '\t-\r\x{85}\p{Z}'),
    'i'
)
GROUP BY label
