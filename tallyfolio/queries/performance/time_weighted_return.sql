-- uses: daily_account_returns
SELECT account, date_trunc('month', date)::DATE AS month, count(*)::INTEGER AS days,
       exp(sum(ln(1 + daily_return))) AS growth,
       exp(sum(sum(ln(1 + daily_return))) OVER (PARTITION BY account ORDER BY month)) AS cumulative_growth
FROM daily_account_returns
GROUP BY account, month
