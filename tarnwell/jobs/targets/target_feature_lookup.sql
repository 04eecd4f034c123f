WITH targets AS (
    SELECT DISTINCT account_id, timestamp AS target_time, target_id
    FROM account_targets
    WHERE timestamp >= '2000-01-01' AND timestamp < '2022-01-01'
)
SELECT t.*, s.timestamp AS feature_time, balance_avg_30d, login_count_30d, risk_score, segment
FROM targets t
ASOF LEFT JOIN stored_features s
    ON s.account_id = t.account_id AND t.target_time - INTERVAL 5 DAY >= s.timestamp
