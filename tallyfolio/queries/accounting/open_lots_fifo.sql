-- uses: lined_up_trades, daily_quotes
WITH lots AS (
    SELECT *, coalesce(sum(units) FILTER (operation_type = 'sell') OVER (PARTITION BY account, isin), 0) AS sold
    FROM lined_up_trades
), prices AS (
    SELECT isin, arg_max(close_price, date) AS close_price FROM daily_quotes WHERE close_price > 0 GROUP BY isin
)
SELECT account, id, isin, date, least(units, last_unit - sold)::DECIMAL(18, 6) AS remaining,
       (DATE '2024-07-01' - date)::INTEGER AS age_days, remaining * unit_worth AS cost,
       remaining * (close_price - unit_worth) AS unrealized_profit
FROM lots LEFT JOIN prices USING (isin)
WHERE operation_type = 'buy' AND last_unit > sold
