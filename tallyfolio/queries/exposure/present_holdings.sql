-- uses: daily_positions
SELECT account, isin, sum(quantity)::DECIMAL(18, 6) AS quantity
FROM daily_positions
WHERE date = DATE '2024-06-30'
GROUP BY account, isin
