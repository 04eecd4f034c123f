WITH visits AS (
    SELECT DISTINCT visit_id, visitor_id, event_time FROM web_visits WHERE event_time < '2022-01-01'
),
marked AS (
    SELECT *, event_time - lag(event_time) OVER in_order > INTERVAL 30 MINUTE AS opens
    FROM visits
    WINDOW in_order AS (PARTITION BY visitor_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_time) AS number
    FROM marked
),
sessions AS (
    SELECT
        visitor_id,
        min(event_time) AS session_start,
        max(event_time) AS last_seen,
        count(*) AS visits
    FROM numbered
    GROUP BY visitor_id, number
),
recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - session_start AS age
    FROM sessions
    WHERE visitor_id IS NOT NULL AND session_start >= '2021-10-03' AND session_start < '2022-01-01'
)
SELECT
    visitor_id,
    timestamp,
    count(*) FILTER (age <= INTERVAL 14 DAY) AS sessions_14d,
    count(*) FILTER (age <= INTERVAL 30 DAY) AS sessions_30d,
    count(*) FILTER (age <= INTERVAL 90 DAY) AS sessions_90d,
    avg(visits) FILTER (age <= INTERVAL 14 DAY) AS avg_session_visits_14d,
    avg(visits) FILTER (age <= INTERVAL 30 DAY) AS avg_session_visits_30d,
    avg(visits) FILTER (age <= INTERVAL 90 DAY) AS avg_session_visits_90d
FROM recent
GROUP BY visitor_id, timestamp
