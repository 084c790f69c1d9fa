-- uses: typed_rows
SELECT
    row_id,
    debit_value::DOUBLE AS debit_value,
    credit_value::DOUBLE AS credit_value,
    amount_value::DOUBLE AS amount_value,
    bad_money_cells::INT AS bad_cells
FROM typed_rows
