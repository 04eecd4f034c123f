WITH spine AS (
    SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM account_targets t
    WHERE t.timestamp >= '2000-01-01' AND t.timestamp < '2022-01-01'
)
SELECT s.account_id, s.timestamp, payment_id, event_time, amount
FROM spine s
LEFT JOIN card_payments p ON p.account_id = s.account_id
    AND event_time >= s.timestamp - INTERVAL 90 DAY AND event_time < s.timestamp
