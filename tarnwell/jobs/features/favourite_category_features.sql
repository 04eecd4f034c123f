WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
),
counted AS (
    SELECT account_id, days, lower(trim(category, ' ')) AS name, count(*) AS n
    FROM recent
    JOIN (VALUES (14), (30), (90)) AS w(days) ON age <= to_days(days)
    WHERE trim(category, ' ') <> ''
    GROUP BY ALL
),
winners AS (
    SELECT *, n / sum(n) OVER (PARTITION BY account_id, days) AS share
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY account_id, days ORDER BY n DESC, name) = 1
)
SELECT
    account_id,
    timestamp,
    coalesce(max(name) FILTER (days = 14), 'none') AS top_category_14d,
    coalesce(max(name) FILTER (days = 30), 'none') AS top_category_30d,
    coalesce(max(name) FILTER (days = 90), 'none') AS top_category_90d,
    max(share) FILTER (days = 14) AS top_share_14d,
    max(share) FILTER (days = 30) AS top_share_30d,
    max(share) FILTER (days = 90) AS top_share_90d
FROM (SELECT DISTINCT account_id, timestamp FROM recent)
LEFT JOIN winners USING (account_id)
GROUP BY account_id, timestamp
