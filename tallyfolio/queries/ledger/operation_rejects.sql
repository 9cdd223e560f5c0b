-- uses: current_operations, settled_operations
SELECT account, id,
       CASE WHEN dt IS NULL THEN 'bad_date'
            WHEN status IS DISTINCT FROM 'done' THEN 'not_done'
            WHEN currency IS DISTINCT FROM 'rub' THEN 'not_rouble'
            WHEN instrument_type IS NULL THEN 'no_instrument'
            ELSE 'commission' END AS reason,
       dt, status, operation_type, currency, payment
FROM current_operations ANTI JOIN settled_operations USING (account, id)
