-- uses: position_valuation, overnight_moves
WITH ends AS (
    SELECT account, isin, date, coalesce(sum(profit_money), 0) AS profit
    FROM position_valuation
    WHERE date = last_day(date)
    GROUP BY ALL
), gains AS (
    SELECT account, isin, date_trunc('month', date)::DATE AS month, round(sum(gain), 6) AS gain
    FROM overnight_moves
    GROUP BY ALL
), holdings AS (
    SELECT *, coalesce(closing, 0) - coalesce(opening, 0) - coalesce(gain, 0) AS rest
    FROM gains
    FULL JOIN (SELECT account, isin, date + 1 AS month, profit AS opening FROM ends) USING (account, isin, month)
    FULL JOIN (SELECT account, isin, date_trunc('month', date)::DATE AS month, profit AS closing FROM ends)
        USING (account, isin, month)
)
SELECT account, month, coalesce(sum(opening), 0)::DECIMAL(24, 6) AS opening_profit,
       coalesce(sum(gain), 0)::DECIMAL(24, 6) AS price_gain,
       coalesce(sum(rest) FILTER (closing IS NOT NULL), 0)::DECIMAL(24, 6) AS trading,
       coalesce(sum(rest) FILTER (closing IS NULL), 0)::DECIMAL(24, 6) AS closed,
       coalesce(sum(closing), 0)::DECIMAL(24, 6) AS closing_profit
FROM holdings
WHERE month < DATE '2024-07-01'
GROUP BY account, month
