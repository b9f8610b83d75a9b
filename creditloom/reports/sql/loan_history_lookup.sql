SELECT * FROM transactions_before_loan WHERE loan_id = 5126
