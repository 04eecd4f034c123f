WITH current_payments AS (
    SELECT DISTINCT ON (payment_id) * FROM card_payments ORDER BY payment_id, arrived_at DESC
)
SELECT
    date_trunc('month', event_time)::DATE AS month_start,
    coalesce(nullif(lower(trim(a.segment, ' ')), ''), 'unknown') AS segment,
    count(*) AS payments,
    count(DISTINCT p.account_id) AS account_count,
    coalesce(sum(amount), 0)::BIGINT AS spend
FROM current_payments p
LEFT JOIN accounts a ON a.account_id = p.account_id
WHERE status = 'approved' AND event_time IS NOT NULL
GROUP BY 1, 2
