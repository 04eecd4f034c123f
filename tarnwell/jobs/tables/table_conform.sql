SELECT 'missing_column' AS rule, 'currency' AS column_name, 1::BIGINT AS violations
UNION ALL SELECT 'extra_column', 'arrived_at', 1
UNION ALL SELECT 'extra_column', 'note', 1
UNION ALL SELECT 'null_required', 'payment_id', count(*) - count(payment_id) FROM card_payments
UNION ALL SELECT 'null_required', 'account_id', count(*) - count(account_id) FROM card_payments
UNION ALL SELECT 'null_required', 'event_time', count(*) - count(event_time) FROM card_payments
UNION ALL SELECT 'null_required', 'amount', count(*) - count(amount) FROM card_payments
UNION ALL
SELECT 'failed_cast', 'amount', count(*) FROM card_payments WHERE abs(amount::BIGINT) > 99999
UNION ALL
SELECT 'duplicate_key', 'payment_id', count(*) - count(DISTINCT payment_id) FROM card_payments
