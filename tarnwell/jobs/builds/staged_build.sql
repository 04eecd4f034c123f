WITH activity AS (
    SELECT account_id, event_time, amount, NULL AS visit_id FROM card_payments
    UNION ALL
    SELECT account_id, event_time, NULL, visit_id FROM web_visits
),
recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM activity
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
),
totals AS (
    SELECT
        account_id,
        timestamp,
        coalesce(sum(amount) FILTER (age <= INTERVAL 14 DAY), 0)::BIGINT AS spend_14d,
        coalesce(sum(amount) FILTER (age <= INTERVAL 30 DAY), 0)::BIGINT AS spend_30d,
        coalesce(sum(amount) FILTER (age <= INTERVAL 90 DAY), 0)::BIGINT AS spend_90d,
        count(visit_id) FILTER (age <= INTERVAL 14 DAY) AS visits_14d,
        count(visit_id) FILTER (age <= INTERVAL 30 DAY) AS visits_30d,
        count(visit_id) FILTER (age <= INTERVAL 90 DAY) AS visits_90d
    FROM recent
    GROUP BY account_id, timestamp
)
SELECT
    *,
    (spend_14d / 14) / (nullif(spend_90d, 0) / 90) AS spend_change,
    spend_30d / nullif(visits_30d, 0) AS spend_per_visit
FROM totals
