-- uses: portfolio_return_curve
WITH early_deliveries AS (
    SELECT * FROM raw_operations WHERE received_at < TIMESTAMP '2024-06-01'
), reported AS (
    WITH raw_operations AS (FROM early_deliveries) FROM ({portfolio_return_curve})
)
SELECT account, date, reported.invested AS old_invested, reported.profit_money AS old_profit_money,
       restated.invested AS new_invested, restated.profit_money AS new_profit_money
FROM reported FULL JOIN portfolio_return_curve AS restated USING (account, date)
WHERE date < DATE '2024-06-01'
  AND (old_invested IS DISTINCT FROM new_invested OR old_profit_money IS DISTINCT FROM new_profit_money)
