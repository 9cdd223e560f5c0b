-- uses: position_valuation
SELECT account, isin, sum(quantity::DECIMAL(19, 6) * close_price) AS worth
FROM position_valuation
WHERE date = DATE '2024-06-30' AND close_price > 0
GROUP BY account, isin
