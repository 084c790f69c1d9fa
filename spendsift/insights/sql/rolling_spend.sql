-- uses: spending
WITH daily AS (
    SELECT source_dir, posted_date, count(*) AS expenses, sum(spend) AS part
    FROM spending
    GROUP BY source_dir, posted_date
)
SELECT
    a.source_dir, a.posted_date, a.expenses,
    a.part::DOUBLE AS spend,
    sum(if(a.posted_date - b.posted_date < 7, b.part, 0))::DOUBLE AS spend_7d,
    sum(b.part)::DOUBLE AS spend_30d
FROM daily a
JOIN daily b ON a.source_dir = b.source_dir AND a.posted_date - b.posted_date BETWEEN 0 AND 29
GROUP BY a.source_dir, a.posted_date, a.expenses, a.part
