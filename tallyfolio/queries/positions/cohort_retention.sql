-- uses: prepare_trades, daily_positions
WITH members AS (
    SELECT account, date_trunc('month', min(date))::DATE AS cohort FROM prepare_trades GROUP BY account
), months AS (
    SELECT *, unnest(generate_series(cohort, DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month FROM members
)
SELECT cohort, month, count(*) AS cohort_size, count(traded) AS trading, count(held) AS holding
FROM months
LEFT JOIN (
    SELECT DISTINCT account, date_trunc('month', date)::DATE AS month, 1 AS traded FROM prepare_trades
) USING (account, month)
LEFT JOIN (
    SELECT DISTINCT account, date_trunc('month', date)::DATE AS month, 1 AS held
    FROM daily_positions
    WHERE date = last_day(date)
) USING (account, month)
GROUP BY cohort, month
