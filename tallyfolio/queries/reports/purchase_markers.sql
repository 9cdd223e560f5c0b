-- uses: daily_purchases, portfolio_return_curve
SELECT account, date, purchases, profit, 100 * purchases::DOUBLE / nullif(invested, 0)::DOUBLE AS marker_size
FROM daily_purchases JOIN portfolio_return_curve USING (account, date)
