SELECT card_id, disp_id, card_type AS type, day AS issued
FROM raw_card
LEFT JOIN booking_days ON text = raw_card.issued[1:6]
