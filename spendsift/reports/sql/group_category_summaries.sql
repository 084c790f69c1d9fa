-- uses: labelled, group_slugs
WITH lines AS (
    SELECT
        category_group, category, false AS is_total,
        count(*) AS count, sum(signed_amount) AS amount
    FROM labelled
    GROUP BY category_group, category
    UNION ALL
    SELECT category_group, '__GROUP_SUBTOTAL__', true, count(*), sum(signed_amount)
    FROM labelled
    GROUP BY category_group
)
SELECT
    category_group, group_slug,
    row_number() OVER (PARTITION BY category_group ORDER BY is_total, amount DESC, category)
        AS line_no,
    category, is_total, count, amount::DOUBLE AS total_amount
FROM lines JOIN group_slugs USING (category_group)
