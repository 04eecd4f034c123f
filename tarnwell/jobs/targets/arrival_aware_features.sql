WITH spine AS (
    SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM account_targets t
    WHERE t.timestamp >= '2000-01-01' AND t.timestamp < '2022-01-01'
),
known AS (
    SELECT s.*, amount, s.timestamp - event_time AS age
    FROM spine s
    JOIN (SELECT DISTINCT * FROM card_payments) p ON p.account_id = s.account_id
        AND p.arrived_at < s.timestamp AND p.event_time < s.timestamp
    ANTI JOIN card_payments later ON later.payment_id = p.payment_id
        AND later.arrived_at > p.arrived_at AND later.arrived_at < s.timestamp
)
SELECT
    account_id,
    timestamp,
    count(*) FILTER (age <= INTERVAL 14 DAY) AS payments_14d,
    count(*) FILTER (age <= INTERVAL 30 DAY) AS payments_30d,
    count(*) FILTER (age <= INTERVAL 90 DAY) AS payments_90d,
    coalesce(sum(amount) FILTER (age <= INTERVAL 14 DAY), 0)::BIGINT AS spend_14d,
    coalesce(sum(amount) FILTER (age <= INTERVAL 30 DAY), 0)::BIGINT AS spend_30d,
    coalesce(sum(amount) FILTER (age <= INTERVAL 90 DAY), 0)::BIGINT AS spend_90d
FROM spine
LEFT JOIN known USING (account_id, timestamp)
GROUP BY account_id, timestamp
