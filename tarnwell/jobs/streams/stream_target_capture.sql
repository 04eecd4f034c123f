SELECT DISTINCT p.account_id, p.event_time AS timestamp, 'offer_converted' AS target_id
FROM card_payments p
ASOF JOIN (FROM web_visits WHERE event_type = 'offer_click') click
    ON click.account_id = p.account_id AND p.event_time > click.event_time
WHERE status = 'approved' AND p.event_time <= click.event_time + INTERVAL 24 HOUR
