SELECT * FROM loan_behaviour
