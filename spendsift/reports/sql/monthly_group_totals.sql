-- uses: labelled
SELECT
    row_number() OVER (ORDER BY month, sum(spend) DESC, category_group) AS line_no,
    month, category_group, sum(signed_amount)::DOUBLE AS total_amount
FROM labelled
WHERE month IS NOT NULL
GROUP BY month, category_group
