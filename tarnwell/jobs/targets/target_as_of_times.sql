SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
FROM account_targets t
WHERE t.timestamp >= '2000-01-01' AND t.timestamp < '2022-01-01'
