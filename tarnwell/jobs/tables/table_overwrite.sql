SELECT *
FROM stored_features
QUALIFY timestamp >= '2021-10-03' OR timestamp = max(timestamp) OVER (PARTITION BY account_id)
