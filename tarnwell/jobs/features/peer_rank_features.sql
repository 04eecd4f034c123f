WITH recent AS (
    SELECT *, TIMESTAMP '2022-01-01' AS timestamp, TIMESTAMP '2022-01-01' - event_time AS age
    FROM card_payments
    WHERE account_id IS NOT NULL AND event_time >= '2021-10-03' AND event_time < '2022-01-01'
),
spend AS (
    SELECT
        account_id,
        TIMESTAMP '2022-01-01' AS timestamp,
        coalesce(nullif(lower(trim(segment, ' ')), ''), 'unknown') AS peer_group,
        coalesce(sum(amount), 0)::BIGINT AS spend_90d
    FROM accounts
    LEFT JOIN recent USING (account_id)
    GROUP BY account_id, segment
)
SELECT
    *,
    (rank() OVER (ORDER BY spend_90d) - 1) / count(*) OVER () AS overall_rank,
    (rank() OVER (peers ORDER BY spend_90d) - 1) / count(*) OVER peers AS peer_rank
FROM spend
WINDOW peers AS (PARTITION BY peer_group)
