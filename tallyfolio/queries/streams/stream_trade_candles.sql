-- uses: trade_filter
SELECT isin, date, first(unit_price ORDER BY dt, account, id) AS open_price, max(unit_price) AS high_price,
       min(unit_price) AS low_price, last(unit_price ORDER BY dt, account, id) AS close_price, count(*) AS trades,
       sum(count)::DECIMAL(24, 6) AS volume, sum(count::DOUBLE * unit_price::DOUBLE) / sum(count)::DOUBLE AS vwap
FROM trade_filter
WHERE isin IS NOT NULL AND count > 0 AND unit_price > 0
GROUP BY isin, date
