-- uses: settled_ledger
SELECT * FROM settled_ledger WHERE dt < TIMESTAMP '2024-07-01'
