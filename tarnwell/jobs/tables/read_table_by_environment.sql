SELECT
    environment,
    account_id,
    segment,
    environment || '_silver.accounts' AS table_name,
    '/' || environment || '/silver/accounts.delta' AS table_path
FROM accounts
JOIN (VALUES ('prod'), ('dev')) AS e(environment) ON environment = 'prod' OR consent
