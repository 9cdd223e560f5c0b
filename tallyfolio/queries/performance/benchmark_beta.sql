-- uses: daily_account_returns
WITH weekdays AS (
    SELECT account, daily_return, sum(gain) OVER same_day / sum(opening_value) OVER same_day AS benchmark
    FROM daily_account_returns
    WHERE isodow(date) <= 5
    WINDOW same_day AS (PARTITION BY date)
)
SELECT account, count(*)::INTEGER AS days,
       CASE WHEN max(benchmark) - min(benchmark) >= 1e-12 THEN regr_slope(daily_return, benchmark) END AS beta,
       CASE WHEN beta IS NOT NULL THEN regr_intercept(daily_return, benchmark) END AS alpha,
       stddev_samp(daily_return - benchmark) AS tracking_error
FROM weekdays
GROUP BY account
HAVING days >= 20
