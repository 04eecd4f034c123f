WITH RECURSIVE weeks AS (
    SELECT
        account_id,
        time_bucket(INTERVAL 7 DAY, event_time, TIMESTAMP '2021-10-30') + INTERVAL 7 DAY AS timestamp,
        coalesce(sum(amount), 0)::BIGINT AS spend
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-30' AND event_time < '2022-01-01'
    GROUP BY ALL
),
scores AS (
    SELECT account_id, timestamp, spend AS spend_7d, greatest(spend, 0)::DOUBLE AS spend_score
    FROM weeks
    QUALIFY timestamp = min(timestamp) OVER (PARTITION BY account_id)
    UNION ALL
    SELECT
        s.account_id,
        s.timestamp + INTERVAL 7 DAY,
        coalesce(w.spend, 0),
        greatest(s.spend_score / 2 + coalesce(w.spend, 0), 0)
    FROM scores s
    LEFT JOIN weeks w ON w.account_id = s.account_id AND w.timestamp = s.timestamp + INTERVAL 7 DAY
    WHERE s.timestamp < '2022-01-01'
)
SELECT * FROM scores
