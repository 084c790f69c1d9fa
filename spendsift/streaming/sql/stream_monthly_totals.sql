-- uses: labelled
SELECT month, category_group, count(*) AS expenses, sum(signed_amount)::DOUBLE AS total_amount
FROM labelled
WHERE month IS NOT NULL
GROUP BY month, category_group
