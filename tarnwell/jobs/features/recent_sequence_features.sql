WITH current_payments AS (
    SELECT DISTINCT ON (payment_id) * FROM card_payments ORDER BY payment_id, arrived_at DESC
)
SELECT
    account_id,
    TIMESTAMP '2022-01-01' AS timestamp,
    list(amount ORDER BY event_time DESC, payment_id DESC)[:10] AS last_amounts,
    list(category ORDER BY event_time DESC, payment_id DESC)[:10] AS last_categories
FROM current_payments
WHERE account_id IS NOT NULL AND event_time < '2022-01-01'
GROUP BY account_id
