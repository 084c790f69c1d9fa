-- Every row with its cells cleaned and parsed.
-- uses: trimmed_cells, money_values, date_values
SELECT
    row_id, version, source_dir, source_file, source_row, loaded_at, memo, debit, credit, amount,
    coalesce(r.description, '') AS description,
    regexp_replace(coalesce(r.description, ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')
        AS description_clean,
    nullif(trim(regexp_replace(upper(r.description), '\P{L}+', ' ', 'g')), '') AS merchant,
    nullif(coalesce(category, txn_type), '') AS existing_category,
    d.value AS debit_value,
    c.value AS credit_value,
    a.value AS amount_value,
    t.value AS transaction_date,
    p.value AS posted_date,
    e.value AS entry_date,
    r.posted_date AS posted_date_text,
    strftime(p.value, '%Y-%m') AS month,
    list_count([debit, credit, amount]) AS money_cells,
    money_cells - list_count([d.value, c.value, a.value]) AS bad_money_cells,
    list_count([r.transaction_date, r.posted_date, r.entry_date]) AS date_cells,
    date_cells - list_count([t.value, p.value, e.value]) AS bad_date_cells,
    money_cells + date_cells + list_count([r.description, memo, category, txn_type]) = 0
        AS is_blank
FROM trimmed_cells r
LEFT JOIN money_values d ON d.cell = r.debit
LEFT JOIN money_values c ON c.cell = r.credit
LEFT JOIN money_values a ON a.cell = r.amount
LEFT JOIN date_values t ON t.cell = r.transaction_date
LEFT JOIN date_values p ON p.cell = r.posted_date
LEFT JOIN date_values e ON e.cell = r.entry_date
