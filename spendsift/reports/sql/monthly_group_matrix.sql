-- uses: labelled
WITH totals AS (
    SELECT month, category_group, sum(spend) AS spend
    FROM labelled
    WHERE month IS NOT NULL
    GROUP BY month, category_group
),
grid AS (
    SELECT unnest((SELECT list(DISTINCT month) FROM totals)) AS month, category_group
    FROM (SELECT DISTINCT category_group FROM totals)
)
SELECT month, category_group, coalesce(spend, 0)::DOUBLE AS spend
FROM grid LEFT JOIN totals USING (month, category_group)
