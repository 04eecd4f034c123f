SELECT
    payment_id,
    p.account_id,
    event_time,
    s.timestamp AS feature_time,
    risk_score,
    balance_avg_30d
FROM card_payments p
ASOF LEFT JOIN stored_features s ON s.account_id = p.account_id AND event_time >= s.timestamp
