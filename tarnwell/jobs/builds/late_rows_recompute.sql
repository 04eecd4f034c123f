WITH current_payments AS (
    SELECT DISTINCT ON (payment_id) * FROM card_payments ORDER BY payment_id, arrived_at DESC
),
on_time AS (
    SELECT DISTINCT ON (payment_id) *
    FROM card_payments
    WHERE arrived_at < '2022-01-01'
    ORDER BY payment_id, arrived_at DESC
),
runs AS (
    SELECT is_rerun, account_id, count(*) AS payments, coalesce(sum(amount), 0)::BIGINT AS spend
    FROM (SELECT true AS is_rerun, * FROM current_payments UNION ALL SELECT false, * FROM on_time)
    WHERE account_id IS NOT NULL AND event_time >= '2021-12-02' AND event_time < '2022-01-01'
    GROUP BY ALL
)
SELECT
    rerun.account_id,
    TIMESTAMP '2022-01-01' AS timestamp,
    rerun.payments AS payments_30d,
    rerun.spend AS spend_30d,
    earlier.spend AS first_spend_30d,
    coalesce(rerun.payments <> earlier.payments OR rerun.spend <> earlier.spend, true) AS changed
FROM runs rerun
LEFT JOIN runs earlier ON earlier.account_id = rerun.account_id AND NOT earlier.is_rerun
WHERE rerun.is_rerun
