SELECT
    account_id,
    arg_max(balance_avg_30d, timestamp) FILTER (NOT isnan(balance_avg_30d)) AS balance_avg_30d,
    max(timestamp) FILTER (NOT isnan(balance_avg_30d)) AS balance_avg_30d_at,
    arg_max(credit_use, timestamp) FILTER (NOT isnan(credit_use)) AS credit_use,
    max(timestamp) FILTER (NOT isnan(credit_use)) AS credit_use_at,
    arg_max(risk_score, timestamp) FILTER (risk_score IS NOT NULL) AS risk_score,
    max(timestamp) FILTER (risk_score IS NOT NULL) AS risk_score_at,
    arg_max(segment, timestamp) FILTER (segment IS NOT NULL) AS segment,
    max(timestamp) FILTER (segment IS NOT NULL) AS segment_at
FROM stored_features
WHERE timestamp <= '2022-01-01'
GROUP BY account_id
