-- uses: labelled
WITH quartiles AS (
    SELECT
        source_dir, category,
        list(spend ORDER BY spend)[(count(*) + 3) // 4] AS low,
        list(spend ORDER BY spend)[(3 * count(*) + 3) // 4]::DECIMAL(30, 4) AS high
    FROM labelled
    GROUP BY source_dir, category
    HAVING count(*) >= 8
)
SELECT
    row_id, source_dir, category, description_clean,
    l.spend::DOUBLE AS spend, low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile
FROM labelled l JOIN quartiles USING (source_dir, category)
WHERE l.spend > high + 3 * (high - low)
