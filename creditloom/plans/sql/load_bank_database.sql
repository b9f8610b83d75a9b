-- raw_account := loaded_accounts
-- raw_client := loaded_clients
-- raw_disp := loaded_rights
-- raw_card := loaded_cards
-- raw_order := loaded_orders
-- raw_loan := loaded_loans
-- raw_trans := load_ledger_files
-- raw_district := loaded_districts
WITH declared(table_name, place, column_name, column_type) AS (
    SELECT 'account', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_account)
    UNION ALL SELECT 'client', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_client)
    UNION ALL SELECT 'disp', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_disp)
    UNION ALL SELECT 'card', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_card)
    UNION ALL SELECT 'order', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_order)
    UNION ALL SELECT 'loan', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_loan)
    UNION ALL SELECT 'trans', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_trans)
    UNION ALL SELECT 'district', row_number() OVER (), #1, #2 FROM (DESCRIBE FROM clean_district)
),
records(table_name, fields) AS (
    SELECT 'account', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_account
    UNION ALL SELECT 'client', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_client
    UNION ALL SELECT 'disp', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_disp
    UNION ALL SELECT 'card', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_card
    UNION ALL SELECT 'order', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_order
    UNION ALL SELECT 'loan', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_loan
    UNION ALL SELECT 'trans', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_trans
    UNION ALL SELECT 'district', [UNPACK(COLUMNS(*)::VARCHAR)] FROM clean_district
)
SELECT
    table_name,
    column_name,
    CAST(place AS INTEGER) AS column_position,
    count(fields) AS row_count,
    row_count - count(fields[place]) AS null_count,
    count(DISTINCT fields[place]) AS distinct_count,
    sum(TRY_CAST(fields[place] AS DECIMAL(38, 2))) FILTER (column_type NOT IN ('VARCHAR', 'DATE'))
        AS total
FROM declared
LEFT JOIN records USING (table_name)
GROUP BY table_name, column_name, place
