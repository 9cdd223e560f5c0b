-- uses: payload_operations, broker_accounts
SELECT account, nullif(id, '') AS id, dt, nullif(operation_type, '') AS operation_type,
       nullif(instrument_type, '') AS instrument_type, nullif(figi, '') AS figi,
       nullif(ticker, '') AS ticker, nullif(isin, '') AS isin,
       TRY_CAST(quantity_executed AS DECIMAL(18, 6)) AS count, price AS unit_price, payment AS total_price, commission
FROM payload_operations AS entry LEFT JOIN instruments USING (figi)
WHERE account IN (SELECT account FROM broker_accounts) AND status = 'done' AND currency = 'rub'
  AND entry.instrument_type IS NOT NULL AND entry.operation_type IS DISTINCT FROM 'broker_commission'
