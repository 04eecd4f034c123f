WITH listed AS (
    SELECT target_id, max(description) AS description FROM target_dictionary GROUP BY target_id
)
SELECT
    coalesce(l.target_id, t.target_id) AS target_id,
    l.target_id IS NOT NULL AS listed,
    description,
    count(account_id) AS event_count,
    count(DISTINCT account_id) AS account_count
FROM listed l
FULL JOIN account_targets t ON l.target_id = t.target_id
GROUP BY 1, 2, 3
