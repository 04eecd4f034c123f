WITH days AS (
    SELECT 'snapshot' AS mode, TIMESTAMP '2022-01-01' AS timestamp
    UNION ALL
    SELECT 'backfill', unnest(generate_series(TIMESTAMP '2021-12-18', TIMESTAMP '2022-01-01', INTERVAL 1 DAY))
), spine AS (
    SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM account_targets
    WHERE timestamp >= TIMESTAMP '2000-01-01' AND timestamp < TIMESTAMP '2022-01-01'
), pairs AS (
    SELECT mode, account_id, timestamp, event_time, amount, merchant_id
    FROM days JOIN card_payments ON event_time >= timestamp - INTERVAL 90 DAY AND event_time < timestamp
    WHERE account_id IS NOT NULL
    UNION ALL
    SELECT 'target', spine.*, event_time, amount, merchant_id
    FROM spine LEFT JOIN card_payments AS payment
        ON payment.account_id = spine.account_id
        AND event_time >= timestamp - INTERVAL 90 DAY AND event_time < timestamp
), parts AS (
    SELECT mode, account_id, timestamp,
        sum(amount) FILTER (event_time >= timestamp - INTERVAL 14 DAY) AS spend_14d,
        sum(amount) FILTER (event_time >= timestamp - INTERVAL 30 DAY) AS spend_30d,
        sum(amount) FILTER (event_time >= timestamp - INTERVAL 90 DAY) AS spend_90d
    FROM pairs
    GROUP BY mode, account_id, timestamp, event_time::DATE
    UNION ALL BY NAME
    SELECT mode, account_id, timestamp,
        count(DISTINCT event_time::DATE) FILTER (event_time >= timestamp - INTERVAL 14 DAY) AS days_14d,
        count(DISTINCT event_time::DATE) FILTER (event_time >= timestamp - INTERVAL 30 DAY) AS days_30d,
        count(DISTINCT event_time::DATE) FILTER (event_time >= timestamp - INTERVAL 90 DAY) AS days_90d
    FROM pairs
    WHERE merchant_id IS NOT NULL
    GROUP BY mode, account_id, timestamp, merchant_id
)
SELECT mode, account_id, timestamp,
    max(spend_14d)::BIGINT AS peak_day_spend_14d,
    max(spend_30d)::BIGINT AS peak_day_spend_30d,
    max(spend_90d)::BIGINT AS peak_day_spend_90d,
    count(*) FILTER (days_14d > 1) AS repeat_merchants_14d,
    count(*) FILTER (days_30d > 1) AS repeat_merchants_30d,
    count(*) FILTER (days_90d > 1) AS repeat_merchants_90d
FROM parts
GROUP BY ALL
