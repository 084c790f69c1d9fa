-- uses: typed_rows
WITH covered AS (
    SELECT DISTINCT source_dir, date_trunc('month', posted_date) AS start
    FROM typed_rows
    WHERE posted_date IS NOT NULL
)
SELECT
    a.source_dir,
    strftime(a.start + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
    strftime(min(b.start) - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
    (date_diff('month', a.start, min(b.start)) - 1)::INT AS months_missing
FROM covered a JOIN covered b ON a.source_dir = b.source_dir AND b.start > a.start
GROUP BY a.source_dir, a.start
HAVING months_missing > 0
