WITH cells AS (
    FROM (
        SELECT account_id, timestamp,
            COLUMNS(* EXCLUDE (account_id, timestamp, segment, has_loan))::DOUBLE
        FROM stored_features
        -- A row without values, so that an empty store still lists every feature.
        UNION ALL BY NAME SELECT 0 AS account_id, TIMESTAMP '0001-01-01' AS timestamp
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, timestamp))))
),
cuts AS (
    SELECT feature, [sorted[(i * len(sorted) + 9) // 10] FOR i IN range(1, 10)] AS points
    FROM (
        SELECT
            feature,
            list(value ORDER BY value) FILTER (isfinite(value) AND timestamp = '2021-10-01') AS sorted
        FROM cells
        GROUP BY feature
    )
),
binned AS (
    SELECT feature, timestamp, coalesce(len([p FOR p IN points IF p < value]), 0) AS bin
    FROM cells
    JOIN cuts USING (feature)
    WHERE isfinite(value)
),
counts AS (
    SELECT
        feature,
        count(*) FILTER (timestamp = '2021-10-01') AS base,
        count(*) FILTER (timestamp = '2022-01-01') AS later
    FROM (SELECT feature, unnest(range(10)) AS bin FROM cuts)
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin
),
shares AS (
    SELECT
        *,
        (base + 0.5) / (sum(base) OVER (PARTITION BY feature) + 5) AS b,
        (later + 0.5) / (sum(later) OVER (PARTITION BY feature) + 5) AS c
    FROM counts
)
SELECT
    feature,
    sum(base)::BIGINT AS base_count,
    sum(later)::BIGINT AS current_count,
    if(sum(base) > 0 AND sum(later) > 0, sum((c - b) * ln(c / b)), NULL) AS psi
FROM shares
GROUP BY feature
