-- uses: prepare_trades
SELECT account, date, isin, figi, ticker, instrument_type, count(*) AS trades,
       coalesce(sum(count), 0)::DECIMAL(18, 6) AS net_count,
       coalesce(sum(total_price), 0)::DECIMAL(24, 6) AS balance_change,
       (sum(net_count) OVER so_far)::DECIMAL(18, 6) AS quantity,
       (-sum(balance_change) OVER so_far)::DECIMAL(24, 6) AS buy_price
FROM prepare_trades
WHERE isin IS NOT NULL AND figi IS NOT NULL AND ticker IS NOT NULL AND instrument_type IS NOT NULL
GROUP BY account, date, isin, figi, ticker, instrument_type
WINDOW so_far AS (PARTITION BY account, isin, figi, ticker, instrument_type ORDER BY date)
