SELECT DISTINCT
    account_id,
    event_time AS timestamp,
    count(*) OVER last_14d AS payments_14d,
    count(*) OVER last_30d AS payments_30d,
    count(*) OVER last_90d AS payments_90d,
    coalesce(sum(amount) OVER last_14d, 0)::BIGINT AS spend_14d,
    coalesce(sum(amount) OVER last_30d, 0)::BIGINT AS spend_30d,
    coalesce(sum(amount) OVER last_90d, 0)::BIGINT AS spend_90d
FROM card_payments
WHERE account_id IS NOT NULL AND event_time IS NOT NULL
WINDOW
    history AS (PARTITION BY account_id ORDER BY event_time),
    last_14d AS (history RANGE BETWEEN to_days(14) PRECEDING AND to_microseconds(1) PRECEDING),
    last_30d AS (history RANGE BETWEEN to_days(30) PRECEDING AND to_microseconds(1) PRECEDING),
    last_90d AS (history RANGE BETWEEN to_days(90) PRECEDING AND to_microseconds(1) PRECEDING)
