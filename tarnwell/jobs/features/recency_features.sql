WITH days AS (
    SELECT account_id, event_time::DATE AS day, max(event_time) AS last_time
    FROM card_payments
    WHERE event_time < '2022-01-01'
    GROUP BY ALL
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY account_id ORDER BY day) AS gap FROM days
)
SELECT
    account_id,
    TIMESTAMP '2022-01-01' AS timestamp,
    max(last_time) AS last_payment_at,
    (DATE '2022-01-01' - max(day))::INTEGER AS days_since_payment,
    count(day) AS active_days,
    max(gap)::INTEGER AS longest_gap_days,
    if(opened_on <= '2022-01-01', DATE '2022-01-01' - opened_on, NULL)::INTEGER AS tenure_days
FROM accounts
LEFT JOIN gaps USING (account_id)
GROUP BY account_id, opened_on
