-- uses: portfolio_return_curve
SELECT account, date, profit, rank() OVER (PARTITION BY date ORDER BY round(profit, 9) DESC) AS rank,
       count(*) OVER (PARTITION BY date) AS peers,
       100 * cume_dist() OVER (PARTITION BY date ORDER BY round(profit, 9)) AS percentile
FROM portfolio_return_curve
WHERE date = last_day(date) AND invested > 0
