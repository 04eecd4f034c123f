SELECT
    s.account_id,
    s.timestamp,
    risk_score,
    coalesce(bool_or(target_id = 'churn'), false) AS churned,
    min(t.timestamp) AS next_target_at,
    first(target_id ORDER BY t.timestamp, target_id) AS next_target_id
FROM stored_features s
LEFT JOIN account_targets t ON t.account_id = s.account_id
    AND t.timestamp >= s.timestamp AND t.timestamp < s.timestamp + INTERVAL 30 DAY
WHERE s.timestamp <= '2022-01-01'
GROUP BY ALL
