-- uses: labelled
WITH sums AS (
    SELECT
        month, category_group, merchant, count(*) AS expenses, sum(spend) AS part,
        sum(sum(spend)) OVER (PARTITION BY month, category_group) AS whole
    FROM labelled
    WHERE month IS NOT NULL
    GROUP BY month, category_group, merchant
)
SELECT
    month, category_group,
    (row_number() OVER (PARTITION BY month, category_group ORDER BY part DESC, merchant))::INT
        AS place,
    merchant, expenses, part::DOUBLE AS spend, part::DOUBLE / whole::DOUBLE AS share
FROM sums
WHERE merchant IS NOT NULL
QUALIFY place <= 10
