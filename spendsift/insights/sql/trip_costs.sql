-- uses: labelled
WITH gaps AS (
    SELECT
        *,
        posted_date - lag(posted_date) OVER (PARTITION BY source_dir ORDER BY posted_date) AS gap
    FROM labelled
    WHERE category_group = 'Trips' AND posted_date IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(if(gap > 3, 1, NULL)) OVER (PARTITION BY source_dir ORDER BY posted_date) AS trip
    FROM gaps
),
weighed AS (
    SELECT *, sum(spend) OVER (PARTITION BY source_dir, trip, category) AS weight FROM numbered
)
SELECT
    source_dir,
    min(posted_date) AS first_date,
    max(posted_date) AS last_date,
    count(*) AS expenses,
    sum(spend)::DOUBLE AS spend,
    first(category ORDER BY weight DESC, category) AS top_category
FROM weighed
GROUP BY source_dir, trip
