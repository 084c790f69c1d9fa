-- The rows of each source's newest export, once each.
SELECT DISTINCT *, NULL::BIGINT AS row_id, 'exported' AS version
FROM reexport_rows
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY source_dir, source_file)
