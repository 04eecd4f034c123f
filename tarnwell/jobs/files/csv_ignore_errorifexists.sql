SELECT * FROM account_targets
