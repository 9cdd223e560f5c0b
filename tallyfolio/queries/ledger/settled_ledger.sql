-- uses: settled_operations
SELECT account, id, dt, operation_type, instrument_type, figi, ticker, isin,
       TRY_CAST(quantity_executed AS DECIMAL(18, 6)) AS count, price AS unit_price, payment AS total_price, commission
FROM settled_operations LEFT JOIN instruments USING (figi)
