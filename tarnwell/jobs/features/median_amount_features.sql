WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
)
SELECT
    account_id,
    timestamp,
    quantile_cont(amount, 0.5) FILTER (age <= INTERVAL 14 DAY) AS median_amount_14d,
    quantile_cont(amount, 0.5) FILTER (age <= INTERVAL 30 DAY) AS median_amount_30d,
    quantile_cont(amount, 0.5) FILTER (age <= INTERVAL 90 DAY) AS median_amount_90d,
    quantile_cont(amount, 0.9) FILTER (age <= INTERVAL 14 DAY) AS p90_amount_14d,
    quantile_cont(amount, 0.9) FILTER (age <= INTERVAL 30 DAY) AS p90_amount_30d,
    quantile_cont(amount, 0.9) FILTER (age <= INTERVAL 90 DAY) AS p90_amount_90d
FROM recent
GROUP BY account_id, timestamp
