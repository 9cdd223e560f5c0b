-- uses: forward_fill_quotes
SELECT *, round(quantity::DECIMAL(24, 6) * close_price - buy_price, 6)::DECIMAL(24, 6) AS profit_money,
       100 * profit_money::DOUBLE / nullif(buy_price, 0)::DOUBLE AS profit_percent
FROM forward_fill_quotes
