SELECT * FROM clean_order WHERE lower(k_symbol) = 'household'
