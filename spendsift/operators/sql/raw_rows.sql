-- The statement rows to work on. Each version of a source takes its own sign vote.
SELECT *, 'stored' AS version FROM statement_rows
