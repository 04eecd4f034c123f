WITH recent AS (
    SELECT
        user_id,
        TIMESTAMP '2024-01-29' AS timestamp,
        TIMESTAMP '2024-01-29' - ts AS age,
        CASE WHEN event_type = 'purchase' AND isfinite(value) THEN value END AS purchase,
        CASE WHEN json_valid(props) THEN
            if(json_type(props, '$.k') LIKE '%BIGINT', TRY_CAST(props ->> '$.k' AS BIGINT), NULL)
        END AS k
    FROM events
    WHERE user_id IS NOT NULL AND ts >= '2024-01-15' AND ts < '2024-01-29'
)
SELECT
    user_id,
    timestamp,
    count(*) FILTER (age <= INTERVAL 1 DAY) AS events_1d,
    count(*) FILTER (age <= INTERVAL 7 DAY) AS events_7d,
    count(*) FILTER (age <= INTERVAL 14 DAY) AS events_14d,
    coalesce(sum(purchase) FILTER (age <= INTERVAL 1 DAY), 0) AS purchase_value_1d,
    coalesce(sum(purchase) FILTER (age <= INTERVAL 7 DAY), 0) AS purchase_value_7d,
    coalesce(sum(purchase) FILTER (age <= INTERVAL 14 DAY), 0) AS purchase_value_14d,
    max(k) FILTER (age <= INTERVAL 1 DAY) AS max_k_1d,
    max(k) FILTER (age <= INTERVAL 7 DAY) AS max_k_7d,
    max(k) FILTER (age <= INTERVAL 14 DAY) AS max_k_14d
FROM recent
GROUP BY user_id, timestamp
