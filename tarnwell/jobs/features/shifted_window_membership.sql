SELECT
    payment_id,
    account_id,
    TIMESTAMP '2021-12-31' AS timestamp,
    event_time,
    amount,
    event_time >= TIMESTAMP '2021-12-31' - INTERVAL 14 DAY AS in_14d,
    event_time >= TIMESTAMP '2021-12-31' - INTERVAL 30 DAY AS in_30d,
    event_time >= TIMESTAMP '2021-12-31' - INTERVAL 90 DAY AS in_90d
FROM card_payments
WHERE account_id IS NOT NULL AND event_time >= '2021-10-02' AND event_time < '2021-12-31'
