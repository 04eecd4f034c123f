SELECT * REPLACE (nullif(status, '') AS status)
FROM card_payments
WHERE status IS DISTINCT FROM 'declined'
