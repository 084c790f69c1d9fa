-- The percentage is rounded in whole numbers, so that exact halves go to the even digit.
-- uses: labelled
WITH coverage AS (
    SELECT
        count(*) AS total_rows,
        10000 * count(matched_category) // greatest(total_rows, 1) AS hundredths,
        10000 * count(matched_category) % greatest(total_rows, 1) AS remainder,
        hundredths + (2 * remainder + hundredths % 2 > total_rows)::INT AS rounded
    FROM labelled
)
SELECT
    category,
    min(priority) AS priority,
    (SELECT count(*) FROM labelled WHERE matched_category = k.category) AS rule_hits,
    (SELECT total_rows FROM coverage) AS total_rows,
    (SELECT rounded / 100 FROM coverage) AS rule_coverage_pct
FROM keyword_rules k
GROUP BY category
