-- uses: settled_ledger
SELECT account, nullif(id, '') AS id, dt, nullif(operation_type, '') AS operation_type,
       nullif(instrument_type, '') AS instrument_type, nullif(figi, '') AS figi, nullif(ticker, '') AS ticker,
       nullif(isin, '') AS isin, count, unit_price, total_price, commission
FROM settled_ledger
