SELECT DISTINCT ON (payment_id) * FROM card_payments ORDER BY payment_id, arrived_at DESC
