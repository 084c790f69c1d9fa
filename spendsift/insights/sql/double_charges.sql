-- uses: spending
SELECT
    row_id,
    lag(row_id) OVER alike AS earlier_row_id,
    source_dir, source_file, posted_date, description_clean,
    spend::DOUBLE AS spend,
    (posted_date - lag(posted_date) OVER alike)::INT AS days_apart
FROM spending
WHERE posted_date IS NOT NULL AND description_clean <> ''
WINDOW alike AS (
    PARTITION BY source_dir, source_file, description_clean, signed_amount
    ORDER BY posted_date, source_row
)
QUALIFY days_apart <= 2
