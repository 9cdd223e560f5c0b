-- uses: trade_filter, splits_table
WITH factors AS (
    SELECT *, coalesce((
        SELECT product(ratio) FROM splits_table WHERE problem IS NULL AND isin = trade.isin AND date >= trade.date
    ), 1) AS factor
    FROM trade_filter AS trade
)
SELECT *, TRY_CAST(count::DOUBLE * factor AS DECIMAL(18, 6)) AS new_count, unit_price::DOUBLE / factor AS new_price
FROM factors
