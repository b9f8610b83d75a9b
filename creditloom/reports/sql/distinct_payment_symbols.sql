SELECT 'trans' AS table_name, k_symbol FROM clean_trans
UNION
SELECT 'trxb4loan', k_symbol FROM transactions_before_loan
