WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE merchant_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
),
merchants AS (
    SELECT
        merchant_id,
        count(*) FILTER (status = 'declined') / count(*) AS decline_rate,
        count(DISTINCT account_id) AS payers
    FROM recent
    GROUP BY merchant_id
)
SELECT
    account_id,
    timestamp,
    count(*) AS merchants_90d,
    avg(decline_rate) AS avg_decline_rate_90d,
    min(payers) AS min_payers_90d
FROM (SELECT DISTINCT account_id, timestamp, merchant_id FROM recent WHERE account_id IS NOT NULL)
JOIN merchants USING (merchant_id)
GROUP BY account_id, timestamp
