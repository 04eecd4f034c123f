WITH spine AS (
    SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM account_targets t
    WHERE t.timestamp >= '2000-01-01' AND t.timestamp < '2022-01-01' AND target_id = 'churn'
),
signs AS (
    SELECT account_id, event_time, 'decline' AS kind FROM card_payments WHERE status = 'declined'
    UNION ALL
    SELECT account_id, event_time, 'visit' FROM web_visits
),
pairs AS (
    SELECT s.*, e.kind, s.timestamp - e.event_time AS age
    FROM spine s
    LEFT JOIN signs e ON e.account_id = s.account_id
        AND e.event_time >= s.timestamp - INTERVAL 90 DAY AND e.event_time < s.timestamp
)
SELECT
    account_id,
    timestamp,
    count(*) FILTER (age <= INTERVAL 14 DAY AND kind = 'decline') AS declined_14d,
    count(*) FILTER (age <= INTERVAL 30 DAY AND kind = 'decline') AS declined_30d,
    count(*) FILTER (age <= INTERVAL 90 DAY AND kind = 'decline') AS declined_90d,
    count(*) FILTER (age <= INTERVAL 14 DAY AND kind = 'visit') AS visits_14d,
    count(*) FILTER (age <= INTERVAL 30 DAY AND kind = 'visit') AS visits_30d,
    count(*) FILTER (age <= INTERVAL 90 DAY AND kind = 'visit') AS visits_90d
FROM pairs
GROUP BY account_id, timestamp
