-- uses: ledger_folder_scan, quotes_directory_scan, chart_quotes
WITH settled_ledger AS (
    FROM ledger_folder_scan
), all_quotes AS (
    FROM quotes UNION ALL SELECT * EXCLUDE (date) FROM quotes_directory_scan
), refreshed_store AS (
    WITH quotes AS (FROM all_quotes) FROM ({quote_history_refresh given settled_ledger})
), overview AS (
    WITH quotes AS (SELECT * EXCLUDE (refreshed) FROM refreshed_store) FROM ({run_overview given settled_ledger})
), wanted AS (
    SELECT account, count(DISTINCT isin) FILTER (isin IN (SELECT isin FROM chart_quotes)) AS refreshed,
           count(DISTINCT isin) - refreshed AS skipped
    FROM settled_ledger
    GROUP BY account
)
FROM overview JOIN wanted USING (account)
