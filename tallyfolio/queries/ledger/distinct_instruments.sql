-- uses: settled_ledger
SELECT 'figi' AS code_type, figi AS code, count(*) AS operations
FROM settled_ledger WHERE figi IS NOT NULL GROUP BY figi
UNION ALL
SELECT 'isin', isin, count(*) FROM settled_ledger WHERE isin IS NOT NULL GROUP BY isin
