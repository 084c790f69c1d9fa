-- uses: labelled
WITH missed AS (FROM labelled WHERE matched_category IS NULL),
label_counts AS (
    SELECT *, count(existing_category) OVER (PARTITION BY merchant, existing_category) AS uses
    FROM missed
)
SELECT
    (row_number() OVER ranking)::INT AS place,
    merchant,
    count(*) AS misses,
    count(DISTINCT source_dir) AS accounts,
    sum(l.spend)::DOUBLE AS spend,
    first(existing_category ORDER BY uses DESC, existing_category) AS usual_label,
    (sum(sum(l.spend)) OVER ranking)::DOUBLE / (SELECT sum(spend)::DOUBLE FROM missed)
        AS cumulative_share
FROM label_counts l
WHERE merchant IS NOT NULL
GROUP BY merchant
WINDOW ranking AS (ORDER BY sum(l.spend) DESC, merchant)
QUALIFY place <= 100
