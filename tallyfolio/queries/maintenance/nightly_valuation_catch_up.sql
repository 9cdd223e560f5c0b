WITH all_deliveries AS (FROM raw_operations), all_splits AS (FROM stock_splits), added AS (
    FROM (
        WITH raw_operations AS (FROM all_deliveries WHERE received_at < DATE '2024-06-29'),
             stock_splits AS (FROM all_splits WHERE date < DATE '2024-06-29')
        SELECT DATE '2024-06-29' AS as_of, * FROM ({position_valuation}) WHERE date >= DATE '2024-06-15'
    ) UNION ALL FROM (
        WITH raw_operations AS (FROM all_deliveries WHERE received_at < DATE '2024-06-30'),
             stock_splits AS (FROM all_splits WHERE date < DATE '2024-06-30')
        SELECT DATE '2024-06-30' AS as_of, * FROM ({position_valuation}) WHERE date >= DATE '2024-06-29'
    ) UNION ALL FROM (
        WITH raw_operations AS (FROM all_deliveries WHERE received_at < DATE '2024-07-01'),
             stock_splits AS (FROM all_splits WHERE date < DATE '2024-07-01')
        SELECT DATE '2024-07-01' AS as_of, * FROM ({position_valuation}) WHERE date >= DATE '2024-06-30'
    )
)
SELECT account, date, * EXCLUDE (account, date) FROM added WHERE date < as_of
