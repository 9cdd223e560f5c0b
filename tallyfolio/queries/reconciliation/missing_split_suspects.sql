-- uses: prepare_trades, daily_quotes
SELECT isin, date_trunc('month', date)::DATE AS month, count(*) AS trades,
       median(unit_price / close_price::DOUBLE) AS median_ratio
FROM prepare_trades JOIN daily_quotes USING (isin, date)
WHERE unit_price > 0 AND close_price > 0
GROUP BY isin, month
HAVING trades >= 2 AND (median_ratio > 1.4 OR median_ratio < 0.7)
