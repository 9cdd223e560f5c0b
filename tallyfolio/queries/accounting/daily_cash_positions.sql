-- uses: current_operations
WITH moves AS (
    SELECT * FROM current_operations WHERE status = 'done' AND currency IS NOT NULL AND dt < TIMESTAMP '2024-07-01'
), entries AS (
    SELECT account, currency, dt, payment AS amount FROM moves
    UNION ALL
    SELECT account, lower(ticker[:3]), dt, if(operation_type = 'sell', -1, 1) * quantity_executed
    FROM moves JOIN instruments USING (figi)
    WHERE ticker IN ('USDRUB', 'EURRUB') AND operation_type IN ('buy', 'buy_card', 'sell')
)
SELECT account, currency, dt::DATE AS date, coalesce(sum(amount), 0)::DECIMAL(24, 6) AS flow,
       (sum(flow) OVER (PARTITION BY account, currency ORDER BY date))::DECIMAL(24, 6) AS balance
FROM entries
GROUP BY account, currency, date
