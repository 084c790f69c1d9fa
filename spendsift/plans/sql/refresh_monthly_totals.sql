-- uses: labelled
-- with: raw_rows = stored_and_exported_rows
WITH sums AS (
    SELECT
        month, category_group,
        sum(signed_amount) FILTER (version = 'stored') AS was,
        sum(signed_amount) FILTER (version = 'exported' OR replaced IS NULL) AS now
    FROM labelled
    LEFT JOIN (SELECT DISTINCT source_dir, source_file, true AS replaced FROM reexport_rows)
        USING (source_dir, source_file)
    WHERE month IS NOT NULL
    GROUP BY month, category_group
)
SELECT
    month, category_group, was::DOUBLE AS old_total, now::DOUBLE AS new_total,
    CASE
        WHEN was IS NULL THEN 'inserted'
        WHEN now IS NULL THEN 'deleted'
        WHEN was = now THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM sums
