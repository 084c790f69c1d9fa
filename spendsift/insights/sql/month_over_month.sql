-- uses: labelled
WITH sums AS (
    SELECT source_dir, category_group, date_trunc('month', posted_date) AS start, sum(spend) AS part
    FROM labelled
    WHERE posted_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        source_dir, category_group, a.start, a.part,
        sum(if(b.start = a.start - INTERVAL 1 MONTH, b.part, 0)) AS month_ago,
        sum(if(b.start = a.start - INTERVAL 12 MONTH, b.part, 0)) AS year_ago,
        sum(if(year(b.start) = year(a.start) AND b.start <= a.start, b.part, 0)) AS this_year
    FROM sums a JOIN sums b USING (source_dir, category_group)
    GROUP BY source_dir, category_group, a.start, a.part
)
SELECT
    source_dir, category_group,
    strftime(start, '%Y-%m') AS month,
    part::DOUBLE AS spend,
    month_ago::DOUBLE AS previous_spend,
    year_ago::DOUBLE AS year_ago_spend,
    (part - month_ago)::DOUBLE / nullif(month_ago, 0)::DOUBLE AS change_ratio,
    this_year::DOUBLE AS year_to_date
FROM compared
