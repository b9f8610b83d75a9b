SELECT DISTINCT * FROM clean_account
