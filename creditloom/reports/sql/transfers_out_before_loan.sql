SELECT * FROM transactions_before_loan WHERE operation = 'transferout'
