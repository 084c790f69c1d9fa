-- uses: labelled
WITH lines AS (
    SELECT
        source_dir, category_group, category, description_clean AS description, false AS is_total,
        count(*) AS count, sum(signed_amount) AS amount
    FROM labelled
    GROUP BY source_dir, category_group, category, description_clean
    UNION ALL
    SELECT
        source_dir, '__ALL__', '__ALL__', '__TOTAL__', true,
        count(signed_amount), coalesce(sum(signed_amount), 0)
    FROM (SELECT DISTINCT source_dir FROM statement_rows) LEFT JOIN labelled USING (source_dir)
    GROUP BY source_dir
)
SELECT
    source_dir,
    row_number() OVER (
        PARTITION BY source_dir
        ORDER BY is_total, category_group, category, amount DESC, description
    ) AS line_no,
    category_group, category, description, is_total, count, amount::DOUBLE AS total_amount
FROM lines
