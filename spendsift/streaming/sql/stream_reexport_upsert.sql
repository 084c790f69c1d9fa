-- uses: signed_rows
-- with: raw_rows = newest_export_rows
SELECT *
FROM (
    SELECT
        source_dir, source_file,
        max(r.exported_at) AT TIME ZONE 'UTC' AS exported_at,
        count(DISTINCT r.exported_at) AS exports_seen
    FROM reexport_rows r
    GROUP BY source_dir, source_file
)
JOIN (
    SELECT
        source_dir, source_file, count(*) AS rows_read, sign_mode,
        count(*) FILTER (signed_amount < 0) AS expenses,
        sum(least(signed_amount, 0))::DOUBLE AS total_amount
    FROM signed_rows
    GROUP BY source_dir, source_file, sign_mode
) USING (source_dir, source_file)
