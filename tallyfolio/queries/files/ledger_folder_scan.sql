-- uses: ledger_lines
SELECT account, field['id'] AS id, dt, field['operation_type'] AS operation_type,
       field['instrument_type'] AS instrument_type, field['figi'] AS figi, field['ticker'] AS ticker,
       field['isin'] AS isin, TRY_CAST(field['count'] AS DECIMAL(18, 6)) AS count,
       TRY_CAST(field['unit_price'] AS DECIMAL(18, 6)) AS unit_price,
       TRY_CAST(field['total_price'] AS DECIMAL(24, 6)) AS total_price,
       TRY_CAST(field['commission'] AS DECIMAL(24, 6)) AS commission
FROM ledger_lines
WHERE dt IS NOT NULL
