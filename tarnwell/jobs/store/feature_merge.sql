SELECT
    account_id,
    timestamp,
    if(is_incoming, incoming.segment, s.segment) AS segment,
    birth_year,
    risk_score,
    login_count_30d
FROM stored_features s
FULL JOIN (SELECT *, TIMESTAMP '2022-01-01' AS timestamp, true AS is_incoming FROM accounts) incoming
    USING (account_id, timestamp)
