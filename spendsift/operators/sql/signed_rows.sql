-- Every row with its signed amount and its inflow under its source's sign mode.
-- uses: typed_rows, votes
SELECT
    typed_rows.*,
    sign_mode,
    CASE sign_mode
        WHEN 'debit' THEN -debit_value
        WHEN 'amount_negative' THEN amount_value
        WHEN 'amount_positive' THEN -amount_value
    END AS signed_amount,
    CASE
        WHEN sign_mode IN ('debit', 'credit_only')
            THEN greatest(credit_value, 0)::DECIMAL(38, 4) + greatest(-debit_value, 0)
        WHEN sign_mode = 'amount_negative' THEN greatest(amount_value, 0)
        WHEN sign_mode = 'amount_positive' THEN greatest(-amount_value, 0)
        ELSE 0
    END AS inflow
FROM typed_rows JOIN votes USING (version, source_dir, source_file)
