WITH cells AS (
    FROM (
        SELECT account_id, timestamp,
            COLUMNS(* EXCLUDE (account_id, timestamp, segment, has_loan))::DOUBLE
        FROM stored_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (account_id, timestamp))))
)
SELECT
    date_trunc('month', timestamp)::DATE AS month_start,
    feature,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_samp(value) FILTER (isfinite(value)) AS stddev_value
FROM cells
GROUP BY ALL
