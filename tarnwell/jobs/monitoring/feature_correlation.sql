WITH cells AS (
    FROM (
        SELECT account_id, timestamp,
            COLUMNS(* EXCLUDE (account_id, timestamp, segment, has_loan))::DOUBLE
        FROM stored_features
        -- A row without values, so that an empty store still lists every feature.
        UNION ALL BY NAME SELECT 0 AS account_id, TIMESTAMP '0001-01-01' AS timestamp
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, timestamp))))
),
pairs AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        if(isfinite(a.value) AND isfinite(b.value), a.value, NULL) AS x,
        if(isfinite(a.value) AND isfinite(b.value), b.value, NULL) AS y
    FROM cells a
    JOIN cells b USING (account_id, timestamp)
    WHERE a.feature < b.feature
)
SELECT
    feature_a,
    feature_b,
    count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
