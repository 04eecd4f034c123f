WITH cells AS (
    FROM (
        SELECT account_id, timestamp,
            COLUMNS(* EXCLUDE (account_id, timestamp, segment, has_loan))::DOUBLE
        FROM stored_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, timestamp))))
),
reached AS (
    SELECT DISTINCT account_id, target_id, true AS hit
    FROM account_targets
    WHERE timestamp >= '2021-12-01' AND timestamp < '2021-12-31'
),
per_value AS (
    SELECT target_id, feature, value, count(hit) AS hits, count(*) - count(hit) AS misses
    FROM cells
    CROSS JOIN (SELECT DISTINCT target_id FROM account_targets)
    LEFT JOIN reached USING (account_id, target_id)
    WHERE timestamp = '2021-12-01' AND isfinite(value)
    GROUP BY ALL
),
beaten AS (
    SELECT
        *,
        sum(misses) OVER (PARTITION BY target_id, feature ORDER BY value) - misses / 2 AS wins
    FROM per_value
)
SELECT
    target_id,
    feature,
    coalesce(sum(hits), 0)::BIGINT AS positives,
    coalesce(sum(misses), 0)::BIGINT AS negatives,
    sum(hits * wins) / nullif(sum(hits) * sum(misses), 0) AS auc
FROM (SELECT DISTINCT target_id FROM account_targets)
CROSS JOIN (SELECT DISTINCT feature FROM cells)
LEFT JOIN beaten USING (target_id, feature)
GROUP BY ALL
