-- uses: broker_ledger_export, broker_accounts
WITH chosen_ledger AS (
    FROM broker_ledger_export WHERE account IN (SELECT account FROM broker_accounts WHERE broker_account_type = 'Main')
), after_first AS (
    WITH settled_ledger AS (FROM broker_ledger_export) FROM ({quote_history_refresh given settled_ledger})
), recent_searches AS (
    FROM searches WHERE fetched_at >= TIMESTAMP '2024-07-08 02:00:00'
), recent_charts AS (
    FROM charts WHERE fetched_at >= TIMESTAMP '2024-07-08 02:00:00'
), after_second AS (
    WITH settled_ledger AS (FROM chosen_ledger), quotes AS (SELECT * EXCLUDE (refreshed) FROM after_first),
         searches AS (FROM recent_searches), charts AS (FROM recent_charts)
    FROM ({quote_history_refresh given settled_ledger})
)
SELECT *, CASE WHEN isin IN (SELECT isin FROM after_second WHERE refreshed) THEN 2
               WHEN isin IN (SELECT isin FROM after_first WHERE refreshed) THEN 1 ELSE 0 END AS price_run
FROM (
    WITH settled_ledger AS (FROM chosen_ledger), quotes AS (SELECT * EXCLUDE (refreshed) FROM after_second)
    FROM ({latest_snapshot given settled_ledger})
)
