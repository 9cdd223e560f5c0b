-- uses: daily_account_returns
WITH levels AS (
    SELECT account, date, product(1 + daily_return) OVER (PARTITION BY account ORDER BY date) AS level
    FROM daily_account_returns
    UNION ALL SELECT account, min(date) - 1, 1 FROM daily_account_returns GROUP BY account
), falls AS (
    SELECT *, max(level) OVER (PARTITION BY account ORDER BY date) AS peak, 1 - level / peak AS fall FROM levels
), deepest_days AS (
    SELECT *, max(fall) OVER (PARTITION BY account) AS deepest FROM falls QUALIFY fall >= deepest - 1e-9
), troughs AS (
    SELECT account, deepest, min(date) AS trough_date, arg_min(peak, date) AS peak
    FROM deepest_days
    WHERE deepest > 1e-9
    GROUP BY account, deepest
)
SELECT account, coalesce(deepest, 0) AS max_drawdown,
       min(date) FILTER (date <= trough_date AND level >= peak - 1e-9) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND level >= peak - 1e-9) AS recovery_date
FROM levels LEFT JOIN troughs USING (account)
GROUP BY account, deepest, trough_date
