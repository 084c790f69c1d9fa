-- uses: spending, match_refunds, match_transfers
WITH judged AS (
    SELECT
        *,
        row_id IN (SELECT expense_row_id FROM match_refunds) AS is_refunded,
        row_id IN (SELECT expense_row_id FROM match_transfers) AS is_transfer
    FROM spending
    WHERE month IS NOT NULL
)
SELECT
    source_dir, month,
    sum(spend)::DOUBLE AS gross_spend,
    sum(if(is_refunded, spend, 0))::DOUBLE AS refunded,
    sum(if(is_transfer AND NOT is_refunded, spend, 0))::DOUBLE AS transferred,
    sum(if(is_transfer OR is_refunded, 0, spend))::DOUBLE AS net_spend
FROM judged
GROUP BY source_dir, month
