-- uses: labelled
WITH lines AS (
    SELECT
        category_group, category, description_clean AS description, false AS is_total,
        count(*) AS count, sum(signed_amount) AS amount
    FROM labelled
    GROUP BY category_group, category, description_clean
    UNION ALL
    SELECT '__ALL__', '__ALL__', '__TOTAL__', true, count(*), coalesce(sum(signed_amount), 0)
    FROM labelled
)
SELECT
    row_number() OVER (ORDER BY is_total, category_group, category, amount DESC, description)
        AS line_no,
    category_group, category, description, is_total, count, amount::DOUBLE AS total_amount
FROM lines
