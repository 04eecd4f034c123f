SELECT
    account_id,
    event_time::DATE AS event_date,
    count(*) AS payments,
    coalesce(sum(amount), 0)::BIGINT AS spend
FROM card_payments
WHERE account_id IS NOT NULL AND arrived_at BETWEEN event_time AND event_time + INTERVAL 3 DAY
GROUP BY ALL
