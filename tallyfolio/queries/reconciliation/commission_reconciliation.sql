-- uses: current_operations
SELECT account, dt::DATE AS date, currency,
       coalesce(sum(commission) FILTER (operation_type IS DISTINCT FROM 'broker_commission'), 0)::DECIMAL(24, 6)
           AS stated,
       coalesce(sum(payment) FILTER (operation_type = 'broker_commission'), 0)::DECIMAL(24, 6) AS charged,
       (charged - stated)::DECIMAL(24, 6) AS difference
FROM current_operations
WHERE status = 'done' AND dt IS NOT NULL AND currency IS NOT NULL
GROUP BY account, date, currency
HAVING charged <> stated
