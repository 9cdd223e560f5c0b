-- uses: ledger_folder_scan, quotes_directory_scan
WITH settled_ledger AS (
    FROM ledger_folder_scan
), all_quotes AS (
    FROM quotes UNION ALL SELECT * EXCLUDE (date) FROM quotes_directory_scan
)
FROM (WITH quotes AS (FROM all_quotes) FROM ({holdings_summary given settled_ledger}))
