-- uses: settled_ledger, payload_operations, fetched_histories
WITH last_entries AS (
    SELECT * FROM payload_operations
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY position DESC) = 1
), fresh AS (
    SELECT account, id, dt, operation_type, instrument_type, figi, ticker, isin,
           TRY_CAST(quantity_executed AS DECIMAL(18, 6)) AS count, price AS unit_price, payment AS total_price,
           commission
    FROM last_entries LEFT JOIN instruments USING (figi)
    WHERE status = 'done' AND currency = 'rub' AND instrument_type IS NOT NULL
      AND operation_type IS DISTINCT FROM 'broker_commission'
)
SELECT *, 'untouched' AS change FROM settled_ledger ANTI JOIN fetched_histories USING (account)
UNION ALL SELECT *, 'added' FROM fresh ANTI JOIN settled_ledger USING (account, id)
UNION ALL SELECT *, 'same' FROM (FROM fresh INTERSECT FROM settled_ledger)
UNION ALL SELECT *, 'changed' FROM (FROM fresh EXCEPT FROM settled_ledger) SEMI JOIN settled_ledger USING (account, id)
