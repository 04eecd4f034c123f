WITH spine AS (
    SELECT DISTINCT account_id, timestamp - INTERVAL 5 DAY AS timestamp
    FROM account_targets t
    WHERE t.timestamp >= '2000-01-01' AND t.timestamp < '2022-01-01'
)
SELECT
    s.account_id,
    s.timestamp,
    changed_at,
    segment,
    consent,
    count(*) FILTER (changed_at >= s.timestamp - INTERVAL 90 DAY) OVER earlier AS changes_90d
FROM spine s
LEFT JOIN (SELECT DISTINCT * FROM account_updates) u
    ON u.account_id = s.account_id AND changed_at < s.timestamp
WINDOW earlier AS (PARTITION BY s.account_id, s.timestamp)
QUALIFY row_number() OVER (earlier ORDER BY changed_at DESC, update_id DESC) = 1
