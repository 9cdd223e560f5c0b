-- uses: daily_positions
SELECT account, ticker, min(date) AS first_date, max(date) AS last_date, (last_date - first_date)::INTEGER AS days,
       count(DISTINCT date)::INTEGER AS days_held
FROM daily_positions
GROUP BY account, ticker
