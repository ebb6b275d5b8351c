SELECT step::VARCHAR AS message_key, * FROM payments
