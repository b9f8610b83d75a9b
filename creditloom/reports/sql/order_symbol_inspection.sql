SELECT
    order_id,
    k_symbol,
    k_symbol[10:] AS symbol_tail,
    CAST(strlen(k_symbol) AS INTEGER) AS symbol_bytes
FROM clean_order
