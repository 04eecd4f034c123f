WITH calendar AS (
    SELECT unnest(generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY))
        AS timestamp
),
pairs AS (
    SELECT account_id, timestamp, amount, timestamp - event_time AS age
    FROM calendar
    JOIN card_payments ON event_time >= timestamp - INTERVAL 90 DAY AND event_time < timestamp
    WHERE account_id IS NOT NULL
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
