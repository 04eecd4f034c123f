WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
)
SELECT
    account_id,
    timestamp,
    avg(amount) FILTER (age <= INTERVAL 14 DAY) AS avg_amount_14d,
    avg(amount) FILTER (age <= INTERVAL 30 DAY) AS avg_amount_30d,
    avg(amount) FILTER (age <= INTERVAL 90 DAY) AS avg_amount_90d,
    min(amount) FILTER (age <= INTERVAL 14 DAY) AS min_amount_14d,
    min(amount) FILTER (age <= INTERVAL 30 DAY) AS min_amount_30d,
    min(amount) FILTER (age <= INTERVAL 90 DAY) AS min_amount_90d,
    max(amount) FILTER (age <= INTERVAL 14 DAY) AS max_amount_14d,
    max(amount) FILTER (age <= INTERVAL 30 DAY) AS max_amount_30d,
    max(amount) FILTER (age <= INTERVAL 90 DAY) AS max_amount_90d,
    stddev_samp(amount) FILTER (age <= INTERVAL 14 DAY) AS stddev_amount_14d,
    stddev_samp(amount) FILTER (age <= INTERVAL 30 DAY) AS stddev_amount_30d,
    stddev_samp(amount) FILTER (age <= INTERVAL 90 DAY) AS stddev_amount_90d,
    count(DISTINCT merchant_id) FILTER (age <= INTERVAL 14 DAY) AS merchants_14d,
    count(DISTINCT merchant_id) FILTER (age <= INTERVAL 30 DAY) AS merchants_30d,
    count(DISTINCT merchant_id) FILTER (age <= INTERVAL 90 DAY) AS merchants_90d,
    count(*) FILTER (age <= INTERVAL 14 DAY AND status = 'declined') AS declined_14d,
    count(*) FILTER (age <= INTERVAL 30 DAY AND status = 'declined') AS declined_30d,
    count(*) FILTER (age <= INTERVAL 90 DAY AND status = 'declined') AS declined_90d
FROM recent
GROUP BY account_id, timestamp
