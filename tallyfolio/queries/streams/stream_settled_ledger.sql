-- uses: settled_ledger
SELECT * FROM settled_ledger
