SELECT * EXCLUDE (loan_id) FROM identified_training_rows
