-- uses: broker_ledger_export
WITH settled_ledger AS (
    FROM broker_ledger_export
), refreshed_store AS (
    {quote_history_refresh given settled_ledger}
)
FROM (
    WITH quotes AS (SELECT * EXCLUDE (refreshed) FROM refreshed_store) FROM ({run_overview given settled_ledger})
)
