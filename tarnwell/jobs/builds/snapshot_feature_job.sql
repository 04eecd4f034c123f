WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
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
FROM recent
GROUP BY account_id, timestamp
