SELECT unnest(['csv', 'json', 'parquet', 'table']) AS sink, *
FROM (
    SELECT
        account_id,
        event_time::DATE AS event_date,
        count(*) AS visits,
        sum(dwell_ms)::BIGINT AS dwell_ms
    FROM web_visits
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
)
