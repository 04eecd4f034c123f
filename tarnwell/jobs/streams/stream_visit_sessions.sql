WITH visits AS (
    SELECT * FROM web_visits WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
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
)
SELECT * FROM sessions
