-- uses: active_ticker_history
WITH tickers AS (
    SELECT account, ticker,
           last(quantity ORDER BY date, figi, instrument_type) AS cnt,
           last(buy_price ORDER BY date, figi, instrument_type) AS buy_price,
           last(avg_price ORDER BY date, figi, instrument_type) AS avg_price,
           min(profit_percent) AS min_profit, max(profit_percent) AS max_profit,
           last(profit_percent ORDER BY date, figi, instrument_type) FILTER (profit_percent IS NOT NULL) AS last_profit,
           (max(date) - min(date))::INTEGER AS days
    FROM active_ticker_history
    GROUP BY account, ticker
)
SELECT *, row_number() OVER (PARTITION BY account ORDER BY buy_price DESC, ticker)::INTEGER AS position FROM tickers
