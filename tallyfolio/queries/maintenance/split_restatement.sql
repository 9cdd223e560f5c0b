-- uses: daily_positions
WITH early_splits AS (
    SELECT * FROM stock_splits WHERE date < DATE '2024-01-01'
), reported AS (
    WITH stock_splits AS (FROM early_splits) FROM ({daily_positions})
), differing AS (
    SELECT account, isin, date, sum(was) AS before_units, sum(became) AS after_units
    FROM (
        SELECT account, isin, date, quantity AS was, 0 AS became FROM reported
        UNION ALL SELECT account, isin, date, 0, quantity FROM daily_positions
    )
    GROUP BY account, isin, date
    HAVING before_units <> after_units
)
SELECT account, isin, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS days,
       arg_max(before_units, date)::DECIMAL(18, 6) AS old_quantity,
       arg_max(after_units, date)::DECIMAL(18, 6) AS new_quantity
FROM differing
GROUP BY account, isin
