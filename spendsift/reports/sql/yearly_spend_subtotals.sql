-- uses: labelled
WITH sums AS (
    SELECT
        source_dir,
        year(posted_date)::INT AS year,
        ['category', 'group', 'year'][1 + grouping(category) + grouping(category_group)] AS level,
        category_group, category, count(*) AS expenses, sum(spend)::DOUBLE AS spend
    FROM labelled
    WHERE posted_date IS NOT NULL
    GROUP BY source_dir, year(posted_date), ROLLUP (category_group, category)
)
SELECT sums.*, sums.spend / whole.spend AS share
FROM sums JOIN (FROM sums WHERE level = 'year') whole USING (source_dir, year)
