-- uses: spending
SELECT
    r.row_id AS refund_row_id,
    e.row_id AS expense_row_id,
    source_dir, merchant,
    r.inflow::DOUBLE AS refunded,
    (r.posted_date - e.posted_date)::INT AS days_later
FROM signed_rows r JOIN spending e USING (source_dir, merchant)
WHERE r.inflow = e.spend AND r.row_id <> e.row_id AND days_later BETWEEN 0 AND 60
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY e.posted_date DESC, e.row_id DESC) = 1
