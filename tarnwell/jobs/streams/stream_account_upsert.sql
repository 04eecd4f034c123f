WITH latest AS (
    SELECT DISTINCT ON (account_id) *
    FROM account_updates
    WHERE account_id IS NOT NULL
    ORDER BY account_id, changed_at DESC NULLS LAST, update_id DESC
)
SELECT account_id, update_id, segment, consent FROM latest
UNION ALL
SELECT account_id, NULL, segment, consent FROM accounts ANTI JOIN latest USING (account_id)
