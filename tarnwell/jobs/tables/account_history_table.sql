WITH counting AS (
    FROM account_updates
    WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
), openings AS (
    FROM counting
    WINDOW in_order AS (PARTITION BY account_id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order = 1
        OR segment IS DISTINCT FROM lag(segment) OVER in_order
        OR consent IS DISTINCT FROM lag(consent) OVER in_order
)
SELECT account_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS valid_to, segment, consent
FROM openings
