-- uses: current_operations
SELECT *
FROM current_operations
WHERE dt IS NOT NULL AND status = 'done' AND currency = 'rub' AND instrument_type IS NOT NULL
  AND operation_type IS DISTINCT FROM 'broker_commission'
