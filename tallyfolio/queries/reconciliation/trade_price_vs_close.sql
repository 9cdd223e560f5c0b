-- uses: prepare_trades, daily_quotes
SELECT account, id, trade.isin, trade.date, operation_type, unit_price, quote.date AS quote_date, close_price,
       unit_price / close_price::DOUBLE AS price_ratio
FROM prepare_trades AS trade LEFT JOIN daily_quotes AS quote
ON quote.isin = trade.isin AND close_price > 0 AND quote.date BETWEEN trade.date - 7 AND trade.date - 1
WHERE trade.isin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY quote.date DESC) = 1
