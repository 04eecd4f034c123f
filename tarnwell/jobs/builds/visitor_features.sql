WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM web_visits
    WHERE visitor_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
)
SELECT
    visitor_id,
    timestamp,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 14 DAY) AS visits_14d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 30 DAY) AS visits_30d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 90 DAY) AS visits_90d,
    count(DISTINCT url) FILTER (age <= INTERVAL 14 DAY) AS pages_14d,
    count(DISTINCT url) FILTER (age <= INTERVAL 30 DAY) AS pages_30d,
    count(DISTINCT url) FILTER (age <= INTERVAL 90 DAY) AS pages_90d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 14 DAY AND list_contains(tags, 'loans')) AS loan_visits_14d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 30 DAY AND list_contains(tags, 'loans')) AS loan_visits_30d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 90 DAY AND list_contains(tags, 'loans')) AS loan_visits_90d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 14 DAY AND device.kind = 'phone') AS phone_visits_14d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 30 DAY AND device.kind = 'phone') AS phone_visits_30d,
    count(DISTINCT visit_id) FILTER (age <= INTERVAL 90 DAY AND device.kind = 'phone') AS phone_visits_90d
FROM recent
GROUP BY visitor_id, timestamp
