-- uses: spending
SELECT
    merchant,
    first(description_clean ORDER BY uses DESC, description_clean) AS usual_description,
    count(DISTINCT description_clean) AS spellings,
    count(DISTINCT source_dir) AS accounts,
    count(*) AS expenses,
    sum(spend)::DOUBLE AS spend
FROM (SELECT *, count(*) OVER (PARTITION BY description_clean) AS uses FROM spending)
WHERE merchant IS NOT NULL
GROUP BY merchant
