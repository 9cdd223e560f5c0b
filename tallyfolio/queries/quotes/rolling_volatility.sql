-- uses: price_returns
SELECT isin, date, log_return, stddev_samp(log_return) OVER recent * sqrt(252) AS volatility
FROM (SELECT isin, date, ln(close_price::DOUBLE / previous_price::DOUBLE) AS log_return FROM price_returns)
WINDOW recent AS (PARTITION BY isin ORDER BY date ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
