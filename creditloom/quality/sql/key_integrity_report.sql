WITH checked(table_name, column_name) AS (
    VALUES
        ('account', 'district_id'), ('client', 'district_id'), ('disp', 'client_id'),
        ('disp', 'account_id'), ('card', 'disp_id'), ('order', 'account_id'),
        ('loan', 'account_id'), ('trans', 'account_id')
),
uses(table_name, column_name, id) AS (
    SELECT 'account', 'district_id', district_id FROM raw_account
    UNION ALL SELECT 'client', 'district_id', district_id FROM raw_client
    UNION ALL SELECT 'disp', 'client_id', client_id FROM raw_disp
    UNION ALL SELECT 'disp', 'account_id', account_id FROM raw_disp
    UNION ALL SELECT 'card', 'disp_id', disp_id FROM raw_card
    UNION ALL SELECT 'order', 'account_id', account_id FROM raw_order
    UNION ALL SELECT 'loan', 'account_id', account_id FROM raw_loan
    UNION ALL SELECT 'trans', 'account_id', account_id FROM raw_trans
),
known(column_name, id) AS (
    SELECT 'district_id', district_id FROM raw_district
    UNION SELECT 'client_id', client_id FROM raw_client
    UNION SELECT 'account_id', account_id FROM raw_account
    UNION SELECT 'disp_id', disp_id FROM raw_disp
)
SELECT
    table_name,
    column_name,
    count(uses.table_name) AS row_count,
    row_count - count(uses.id) AS null_rows,
    count(uses.id) FILTER (known.id IS NULL) AS orphan_rows,
    count(DISTINCT uses.id) FILTER (known.id IS NULL) AS orphan_keys
FROM checked
LEFT JOIN uses USING (table_name, column_name)
LEFT JOIN known USING (column_name, id)
GROUP BY table_name, column_name
