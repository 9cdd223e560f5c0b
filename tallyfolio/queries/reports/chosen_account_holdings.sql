-- uses: broker_accounts, holdings_summary
SELECT owner, holdings_summary.* FROM broker_accounts JOIN holdings_summary USING (account)
WHERE broker_account_type = 'Savings'
