-- uses: typed_rows, hits
SELECT
    merchant,
    min(loaded_at) AT TIME ZONE 'UTC' AS first_seen,
    max(loaded_at) AT TIME ZONE 'UTC' AS last_seen,
    first(row_id ORDER BY loaded_at, row_id) AS first_row_id,
    first(description_clean ORDER BY loaded_at, row_id) AS first_description,
    count(*) AS rows_seen
FROM typed_rows ANTI JOIN hits USING (description)
WHERE merchant IS NOT NULL
GROUP BY merchant
