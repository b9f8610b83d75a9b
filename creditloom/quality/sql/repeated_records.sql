WITH ids(table_name, record_id) AS (
    SELECT 'account', account_id FROM raw_account
    UNION ALL SELECT 'client', client_id FROM raw_client
    UNION ALL SELECT 'disp', disp_id FROM raw_disp
    UNION ALL SELECT 'card', card_id FROM raw_card
    UNION ALL SELECT 'order', order_id FROM raw_order
    UNION ALL SELECT 'loan', loan_id FROM raw_loan
    UNION ALL SELECT 'trans', trans_id FROM raw_trans
)
SELECT *, count(*) AS copies FROM ids GROUP BY ALL HAVING count(*) > 1
