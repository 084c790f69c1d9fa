-- uses: typed_rows
WITH numbers AS (
    SELECT
        source_dir, source_file,
        regexp_extract(posted_date_text, '^\d+')::INT AS a,
        regexp_extract(posted_date_text, '[/-](\d+)', 1)::INT AS b
    FROM typed_rows
    WHERE posted_date IS NOT NULL AND regexp_matches(posted_date_text, '^\d\d?[/-]')
)
SELECT
    source_dir, source_file,
    count(*) FILTER (a > 12) AS day_first_rows,
    count(*) FILTER (b > 12) AS month_first_rows,
    count(*) FILTER (a <> b AND a <= 12 AND b <= 12) AS ambiguous_rows,
    CASE
        WHEN day_first_rows > 0 AND month_first_rows > 0 THEN 'mixed'
        WHEN day_first_rows > 0 THEN 'day_first'
        WHEN month_first_rows > 0 THEN 'month_first'
        ELSE 'undecided'
    END AS date_order
FROM numbers
GROUP BY source_dir, source_file
