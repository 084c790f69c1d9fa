-- uses: labelled, group_slugs
WITH lines AS (
    SELECT *, false AS is_total FROM labelled
    UNION ALL BY NAME
    SELECT
        category_group, true AS is_total, '__GROUP_TOTAL__' AS description,
        sum(signed_amount) AS signed_amount
    FROM labelled
    GROUP BY category_group
)
SELECT
    category_group, group_slug,
    row_number() OVER (PARTITION BY category_group ORDER BY is_total, row_index) AS line_no,
    is_total, posted_date, transaction_date, entry_date, description, memo, debit, amount,
    signed_amount::DOUBLE AS signed_amount, category, source_file, source_dir
FROM lines JOIN group_slugs USING (category_group)
