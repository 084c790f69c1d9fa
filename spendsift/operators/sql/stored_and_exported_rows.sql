-- The stored rows and the newest exports, as two versions side by side.
-- uses: newest_export_rows
SELECT *, 'stored' AS version FROM statement_rows
UNION ALL BY NAME
SELECT * FROM newest_export_rows
