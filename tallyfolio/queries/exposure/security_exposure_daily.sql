-- uses: position_valuation
WITH positions AS (
    SELECT *, sum(profit_money) OVER (PARTITION BY account, isin, date) AS own_profit FROM position_valuation
)
SELECT isin, date, count(DISTINCT account) AS holders, sum(quantity)::DECIMAL(24, 6) AS quantity,
       sum(buy_price)::DECIMAL(24, 6) AS invested, coalesce(sum(profit_money), 0)::DECIMAL(24, 6) AS profit_money,
       count(*) - count(close_price) AS unpriced, count(DISTINCT account) FILTER (own_profit > 0) AS holders_in_profit
FROM positions
GROUP BY isin, date
