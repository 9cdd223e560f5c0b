-- uses: prepare_trades, daily_quotes
WITH prices AS (
    SELECT isin, date, close_price::DOUBLE AS price FROM daily_quotes WHERE close_price > 0
), moves AS (
    SELECT today.isin, today.date, arg_max(later.price, later.date) / today.price - 1 AS move
    FROM prices AS today JOIN prices AS later
    ON later.isin = today.isin AND later.date BETWEEN today.date + 1 AND today.date + 30
    WHERE today.date + 30 < DATE '2024-07-01'
    GROUP BY today.isin, today.date, today.price
)
SELECT account, operation_type, count(*) AS trades, count(total_price * move) AS measured,
       sum(abs(total_price) * move) / nullif(sum(abs(total_price)) FILTER (move IS NOT NULL), 0) AS later_return
FROM prepare_trades LEFT JOIN moves USING (isin, date)
GROUP BY account, operation_type
