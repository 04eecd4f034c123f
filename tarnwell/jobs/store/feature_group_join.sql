WITH payments AS (
    SELECT account_id, TIMESTAMP '2022-01-01' AS timestamp, sum(amount) AS spend, max(amount) AS top
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-12-02' AND event_time < '2022-01-01'
    GROUP BY account_id
),
visits AS (
    SELECT account_id, timestamp, count(*) AS n
    FROM (VALUES (TIMESTAMP '2021-12-01'), (TIMESTAMP '2022-01-01')) AS calendar(timestamp)
    JOIN web_visits ON event_time >= timestamp - INTERVAL 30 DAY AND event_time < timestamp
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
profiles AS (
    SELECT account_id, TIMESTAMP '2022-01-01' AS timestamp, segment FROM accounts
)
SELECT
    account_id,
    timestamp,
    coalesce(spend, 0)::BIGINT AS spend_30d,
    top AS max_amount_30d,
    coalesce(n, 0) AS visits_30d,
    coalesce(segment, 'unknown') AS segment
FROM payments
FULL JOIN visits USING (account_id, timestamp)
FULL JOIN profiles USING (account_id, timestamp)
