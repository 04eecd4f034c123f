WITH labels AS (
    SELECT account_id, timestamp FROM account_targets WHERE target_id = 'fraud_report'
    UNION
    SELECT account_id, event_time FROM card_payments WHERE status = 'declined' AND account_id IS NOT NULL
), spine AS (
    SELECT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM labels
    WHERE timestamp >= TIMESTAMP '2000-01-01' AND timestamp < TIMESTAMP '2022-01-01'
), pairs AS (
    SELECT spine.*, event_time, merchant_id, CAST(amount * 0.01 AS DECIMAL(12, 2)) AS money
    FROM spine LEFT JOIN card_payments AS payment
        ON payment.account_id = spine.account_id
        AND event_time >= timestamp - INTERVAL 90 DAY AND event_time < timestamp
)
SELECT account_id, timestamp,
    coalesce(sum(money) FILTER (event_time >= timestamp - INTERVAL 14 DAY), 0)::DECIMAL(22, 2) AS spend_14d,
    coalesce(sum(money) FILTER (event_time >= timestamp - INTERVAL 30 DAY), 0)::DECIMAL(22, 2) AS spend_30d,
    coalesce(sum(money) FILTER (event_time >= timestamp - INTERVAL 90 DAY), 0)::DECIMAL(22, 2) AS spend_90d,
    max(money) FILTER (event_time >= timestamp - INTERVAL 14 DAY) AS max_amount_14d,
    max(money) FILTER (event_time >= timestamp - INTERVAL 30 DAY) AS max_amount_30d,
    max(money) FILTER (event_time >= timestamp - INTERVAL 90 DAY) AS max_amount_90d,
    stddev_samp(money) FILTER (event_time >= timestamp - INTERVAL 14 DAY) AS stddev_amount_14d,
    stddev_samp(money) FILTER (event_time >= timestamp - INTERVAL 30 DAY) AS stddev_amount_30d,
    stddev_samp(money) FILTER (event_time >= timestamp - INTERVAL 90 DAY) AS stddev_amount_90d,
    count(DISTINCT merchant_id) FILTER (event_time >= timestamp - INTERVAL 14 DAY) AS merchants_14d,
    count(DISTINCT merchant_id) FILTER (event_time >= timestamp - INTERVAL 30 DAY) AS merchants_30d,
    count(DISTINCT merchant_id) FILTER (event_time >= timestamp - INTERVAL 90 DAY) AS merchants_90d
FROM pairs
GROUP BY ALL
