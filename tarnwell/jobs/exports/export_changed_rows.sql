SELECT
    account_id,
    CASE
        WHEN earlier.timestamp IS NULL THEN 'added'
        WHEN later.timestamp IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    later.segment,
    later.has_loan,
    later.support_calls_30d
FROM (FROM stored_features WHERE timestamp = '2021-12-01') earlier
FULL JOIN (FROM stored_features WHERE timestamp = '2022-01-01') later USING (account_id)
WHERE change_kind <> 'changed'
    OR earlier.segment IS DISTINCT FROM later.segment
    OR earlier.has_loan IS DISTINCT FROM later.has_loan
    OR earlier.support_calls_30d IS DISTINCT FROM later.support_calls_30d
