-- uses: adjusted_trades
WITH positions AS (
    SELECT account, isin, sum(if(operation_type = 'sell', -new_count, new_count))::DECIMAL(18, 6) AS quantity,
           coalesce(-sum(total_price), 0)::DECIMAL(24, 6) AS buy_price
    FROM adjusted_trades
    WHERE isin IS NOT NULL
    GROUP BY account, isin
), prices AS (
    SELECT isin, close_price, dt AS quote_dt
    FROM quotes
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY dt DESC, close_price DESC) = 1
)
SELECT *, round(quantity::DECIMAL(24, 6) * close_price - buy_price, 6)::DECIMAL(24, 6) AS profit_money
FROM positions LEFT JOIN prices USING (isin)
WHERE quantity > 0
