-- uses: typed_rows, votes
WITH sources AS (
    SELECT
        *,
        sign_mode = 'amount_negative' AS is_negative,
        sum(negatives) OVER folder >= greatest(1, sum(positives) OVER folder // 5)
            AS folder_is_negative,
        is_negative <> (negatives + 1 >= greatest(1, positives // 5))
            OR is_negative <> (negatives - 1 >= greatest(1, positives // 5)) AS fragile
    FROM votes
    WHERE sign_mode IN ('amount_negative', 'amount_positive')
    WINDOW folder AS (PARTITION BY source_dir)
),
sums AS (
    SELECT
        source_dir, source_file,
        sum(greatest(-amount_value, 0))::DOUBLE AS below_zero,
        sum(greatest(amount_value, 0))::DOUBLE AS above_zero
    FROM typed_rows
    GROUP BY source_dir, source_file
)
SELECT
    source_dir, source_file, sign_mode,
    if(folder_is_negative, 'amount_negative', 'amount_positive') AS folder_mode,
    fragile,
    if(is_negative, below_zero, above_zero) AS spend,
    if(is_negative, above_zero, below_zero) AS flipped_spend
FROM sources JOIN sums USING (source_dir, source_file)
WHERE fragile OR is_negative <> folder_is_negative
