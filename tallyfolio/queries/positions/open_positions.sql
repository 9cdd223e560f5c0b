-- uses: dated_states
SELECT account, isin, figi, ticker, instrument_type, quantity, buy_price, traded_on AS first_day, max(date) AS last_day
FROM dated_states
WHERE quantity > 0
GROUP BY ALL
