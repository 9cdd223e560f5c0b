-- uses: prepare_trades, portfolio_return_curve
WITH held AS (
    SELECT account, date_trunc('month', date)::DATE AS month, avg(invested + profit_money)::DOUBLE AS average_value
    FROM portfolio_return_curve
    GROUP BY ALL
), months AS (
    SELECT held.*, coalesce(sum(abs(total_price)) FILTER (operation_type = 'buy'), 0)::DECIMAL(24, 6) AS bought,
           coalesce(sum(abs(total_price)) FILTER (operation_type = 'sell'), 0)::DECIMAL(24, 6) AS sold,
           coalesce(-sum(commission), 0)::DECIMAL(24, 6) AS commissions
    FROM held LEFT JOIN prepare_trades AS trade
    ON trade.account = held.account AND date_trunc('month', date) = month AND isin IS NOT NULL
    GROUP BY ALL
)
SELECT *, least(bought, sold)::DOUBLE / nullif(average_value, 0) AS turnover,
       commissions::DOUBLE / nullif(average_value, 0) AS commission_drag
FROM months
