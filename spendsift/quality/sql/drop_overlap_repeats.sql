-- uses: spending
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY source_dir, posted_date, description_clean, signed_amount, source_file
    ) AS in_file
    FROM spending
),
judged AS (
    SELECT
        *,
        first_value(source_file) OVER (alike ORDER BY in_file DESC, source_file) AS kept_file,
        count(DISTINCT source_file) OVER alike AS files
    FROM counted
    WINDOW alike AS (PARTITION BY source_dir, posted_date, description_clean, signed_amount)
)
SELECT
    row_id, source_dir, source_file, posted_date, description_clean,
    signed_amount::DOUBLE AS signed_amount,
    if(posted_date IS NULL, 1, files) AS files_seen
FROM judged
WHERE posted_date IS NULL OR source_file = kept_file
