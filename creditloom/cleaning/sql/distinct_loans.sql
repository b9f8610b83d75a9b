SELECT DISTINCT * FROM clean_loan
