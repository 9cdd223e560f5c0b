-- uses: price_returns, daily_positions
SELECT account, isin, date, previous_date, previous_price, close_price, sum(held.quantity)::DECIMAL(18, 6) AS quantity,
       sum(held.quantity)::DOUBLE * (previous_price - close_price)::DOUBLE AS loss
FROM price_returns JOIN daily_positions AS held USING (isin, date)
WHERE close_price <= 0.95 * previous_price::DECIMAL(24, 6)
GROUP BY account, isin, date, previous_date, previous_price, close_price
