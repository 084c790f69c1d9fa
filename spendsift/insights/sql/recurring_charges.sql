-- uses: spending
WITH charged AS (
    SELECT
        source_dir, merchant, posted_date,
        max(spend) AS price,
        posted_date - lag(posted_date) OVER series AS gap,
        max(spend) <> lag(max(spend)) OVER series AS changed
    FROM spending
    WHERE posted_date IS NOT NULL AND merchant IS NOT NULL
    GROUP BY source_dir, merchant, posted_date
    WINDOW series AS (PARTITION BY source_dir, merchant ORDER BY posted_date)
)
SELECT
    source_dir, merchant,
    count(*) AS charges,
    min(posted_date) AS first_date,
    max(posted_date) AS last_date,
    arg_min(price, posted_date)::DOUBLE AS first_price,
    arg_max(price, posted_date)::DOUBLE AS last_price,
    count(*) FILTER (changed) AS price_changes,
    max(posted_date) FILTER (changed) AS last_change_date
FROM charged
GROUP BY source_dir, merchant
HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)
