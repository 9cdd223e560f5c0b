-- uses: current_operations
SELECT account, id, dt, operation_type, instrument_type, figi, TRY_CAST(quantity_executed AS DECIMAL(18, 6)) AS count,
       price AS unit_price, payment AS total_price, commission
FROM current_operations
