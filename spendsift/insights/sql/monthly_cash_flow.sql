-- uses: signed_rows
WITH sums AS (
    SELECT
        source_dir, month,
        count(*) FILTER (signed_amount < 0) AS expenses,
        count(*) FILTER (inflow > 0) AS receipts,
        sum(greatest(-signed_amount, 0)) AS money_out,
        sum(inflow) AS money_in
    FROM signed_rows
    WHERE month IS NOT NULL AND (signed_amount < 0 OR inflow > 0)
    GROUP BY source_dir, month
)
SELECT
    source_dir, month, expenses, receipts,
    money_out::DOUBLE AS spend,
    money_in::DOUBLE AS inflow,
    (money_in - money_out)::DOUBLE AS net,
    (sum(money_in - money_out) OVER (PARTITION BY source_dir ORDER BY month))::DOUBLE AS running_net
FROM sums
