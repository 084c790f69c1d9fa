-- uses: labelled
SELECT
    matched_category, losing_category,
    count(*) AS expenses, sum(spend)::DOUBLE AS spend, min(description_clean) AS example
FROM labelled
JOIN (SELECT DISTINCT description, category AS losing_category FROM hits) USING (description)
WHERE losing_category <> matched_category
GROUP BY matched_category, losing_category
