SELECT DISTINCT * FROM clean_trans
