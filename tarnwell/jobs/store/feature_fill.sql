WITH defaults AS (
    SELECT map(list(feature), list(fill_value)) AS fill
    FROM feature_catalog
    WHERE entity = 'account'
)
SELECT
    account_id,
    timestamp,
    coalesce(balance_avg_14d, TRY_CAST(fill['balance_avg_14d'] AS DOUBLE)) AS balance_avg_14d,
    coalesce(balance_avg_30d, TRY_CAST(fill['balance_avg_30d'] AS DOUBLE)) AS balance_avg_30d,
    coalesce(balance_avg_90d, TRY_CAST(fill['balance_avg_90d'] AS DOUBLE)) AS balance_avg_90d,
    coalesce(login_count_14d, TRY_CAST(fill['login_count_14d'] AS BIGINT)) AS login_count_14d,
    coalesce(login_count_30d, TRY_CAST(fill['login_count_30d'] AS BIGINT)) AS login_count_30d,
    coalesce(login_count_90d, TRY_CAST(fill['login_count_90d'] AS BIGINT)) AS login_count_90d,
    coalesce(support_calls_14d, TRY_CAST(fill['support_calls_14d'] AS BIGINT)) AS support_calls_14d,
    coalesce(support_calls_30d, TRY_CAST(fill['support_calls_30d'] AS BIGINT)) AS support_calls_30d,
    coalesce(support_calls_90d, TRY_CAST(fill['support_calls_90d'] AS BIGINT)) AS support_calls_90d,
    coalesce(credit_use, TRY_CAST(fill['credit_use'] AS DOUBLE)) AS credit_use,
    coalesce(risk_score, TRY_CAST(fill['risk_score'] AS INTEGER)) AS risk_score,
    coalesce(segment, TRY_CAST(fill['segment'] AS VARCHAR)) AS segment,
    coalesce(has_loan, TRY_CAST(fill['has_loan'] AS BOOLEAN)) AS has_loan
FROM stored_features, defaults
