-- uses: settled_ledger, broker_accounts
SELECT * FROM settled_ledger WHERE account IN (SELECT account FROM broker_accounts WHERE broker_account_type = 'Main')
