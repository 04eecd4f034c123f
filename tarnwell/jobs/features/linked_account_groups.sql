WITH RECURSIVE visits AS (
    SELECT * FROM web_visits SEMI JOIN accounts USING (account_id) WHERE event_time < '2022-01-01'
),
links AS (
    SELECT DISTINCT account_id, visitor_id FROM visits WHERE visitor_id <> ''
),
-- Every account takes the smallest label on any of its devices, until no label falls any more.
labels (account_id, group_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM accounts
    UNION ALL
    SELECT receiver.account_id, min(offers.group_id)
    FROM (
        SELECT visitor_id, min(group_id) AS group_id
        FROM labels JOIN links USING (account_id)
        GROUP BY visitor_id
    ) offers
    JOIN links receiver USING (visitor_id)
    JOIN recurring.labels held ON held.account_id = receiver.account_id
    WHERE offers.group_id < held.group_id
    GROUP BY receiver.account_id
),
totals AS (
    SELECT
        group_id,
        count(DISTINCT account_id) AS group_size,
        count(DISTINCT visit_id) FILTER (event_time >= '2021-10-03') AS group_visits_90d
    FROM labels
    LEFT JOIN visits USING (account_id)
    GROUP BY group_id
)
SELECT account_id, group_id, group_size, group_visits_90d FROM labels JOIN totals USING (group_id)
