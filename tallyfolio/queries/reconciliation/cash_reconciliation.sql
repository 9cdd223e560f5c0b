-- uses: current_operations, cash_balances
WITH balances AS (
    SELECT account, sum(balance)::DECIMAL(24, 6) AS reported FROM cash_balances WHERE currency = 'rub' GROUP BY account
), payments AS (
    SELECT account, sum(payment) AS paid
    FROM current_operations WHERE status = 'done' AND currency = 'rub' GROUP BY account
)
SELECT account, reported, coalesce(paid, 0)::DECIMAL(24, 6) AS booked,
       (reported - booked)::DECIMAL(24, 6) AS difference,
       CASE WHEN reported IS NULL THEN 'no_balance' WHEN abs(difference) <= 0.01 THEN 'match' ELSE 'break' END
           AS outcome
FROM balances FULL JOIN payments USING (account)
