SELECT
    event_time::DATE AS event_date,
    channel,
    count(*) AS payments,
    coalesce(sum(amount), 0)::BIGINT AS spend
FROM card_payments
WHERE event_time >= '2021-10-03' AND event_time < '2022-01-01'
GROUP BY ALL
