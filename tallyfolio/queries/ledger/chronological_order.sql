-- uses: settled_ledger
SELECT account, row_number() OVER (PARTITION BY account ORDER BY dt, id) AS position, id, dt FROM settled_ledger
