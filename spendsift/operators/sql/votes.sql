-- The sign vote of each version of a source.
-- uses: typed_rows
SELECT
    version, source_dir, source_file,
    count(debit) AS debit_cells,
    count(amount) AS amount_cells,
    count(credit) AS credit_cells,
    count(*) FILTER (amount_value < 0) AS negatives,
    count(*) FILTER (amount_value > 0) AS positives,
    CASE
        WHEN debit_cells > 0 THEN 'debit'
        WHEN negatives >= 1 AND negatives >= positives // 5 THEN 'amount_negative'
        WHEN amount_cells > 0 THEN 'amount_positive'
        WHEN credit_cells > 0 THEN 'credit_only'
        ELSE 'unknown'
    END AS sign_mode
FROM typed_rows
GROUP BY version, source_dir, source_file
