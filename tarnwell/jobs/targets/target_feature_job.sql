WITH spine AS (
    SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM account_targets t
    WHERE t.timestamp >= '2000-01-01' AND t.timestamp < '2022-01-01'
),
pairs AS (
    SELECT s.*, e.amount, s.timestamp - e.event_time AS age
    FROM spine s
    LEFT JOIN card_payments e ON e.account_id = s.account_id
        AND e.event_time >= s.timestamp - INTERVAL 90 DAY AND e.event_time < s.timestamp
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
FROM pairs
GROUP BY account_id, timestamp
