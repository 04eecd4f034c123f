SELECT DISTINCT * FROM card_payments WHERE account_id IS NOT NULL AND event_time IS NOT NULL
